"""Feed merges give the same staging however lines are grouped into runs (lines are made up for the test)."""

from __future__ import annotations

import random

import pytest

from tests.test_feed import T0, T1, T2, line
from tests.test_stopped_runs import Stopped, stop, stop_after
from tests.test_upsert import new_store
from tripmart import schema
from tripmart.operators import feed as feed_ops
from tripmart.plans import jobs
from tripmart.sources import tables

EARLY = line("a", total="5.00", at=T0)
HALF = line("a", total="6.00", at=T1)
OTHER_HALF = line("a", total="7.00", at=T1)
LATE = line("a", total="8.00", at=T2)


def merge(spark, store, *runs):
    for lines in runs:
        jobs.merge_feed(spark, spark.createDataFrame(lines, schema.FEED), store)


def totals(spark, store):
    return {r.trip_id: int(r.trip_total) for r in tables.read_table(spark, store.root, "staging").collect()}


@pytest.mark.parametrize(
    "runs,want",
    [
        ([[EARLY], [HALF], [OTHER_HALF]], {"a": 5}),
        ([[HALF], [OTHER_HALF]], {}),
        ([[HALF], [OTHER_HALF], [EARLY]], {"a": 5}),
        ([[LATE], [EARLY]], {"a": 8}),
    ],
    ids=["arrival in two runs", "no version left", "earlier version found later", "older arrival lands late"],
)
def test_grouping_and_order_do_not_matter(spark, runs, want):
    store = new_store(spark)
    merge(spark, store, *runs)
    assert totals(spark, store) == want


def test_corrections_survive_rebuilds_and_refreshes(spark):
    store = new_store(spark)
    raw = spark.createDataFrame([EARLY, line("b", total="1.00", at=T0)], schema.FEED)
    jobs.ingest_feed(spark, raw, store)
    jobs.full_refresh(spark, store)
    merge(spark, store, [HALF])
    jobs.full_refresh(spark, store)
    assert totals(spark, store) == {"a": 6, "b": 1}
    jobs.refresh_staging(spark, store, as_of="2023-11-01")
    assert totals(spark, store) == {"a": 6, "b": 1}
    merge(spark, store, [OTHER_HALF])
    assert totals(spark, store) == {"a": 5, "b": 1}


@pytest.mark.parametrize("raw_loaded,seed", [(True, 0), (False, 1)])
def test_withdrawn_versions_return_to_the_source_row(spark, raw_loaded, seed):
    rng = random.Random(seed)
    source = [line(k, total="1.00", at=T0) for k in "abc"]
    lines = [line(k, total=f"{rng.choice([5, 6])}.00", at=at, start=f"2023-11-{rng.choice([28, 30])} 10:00:00") for k in "abde" for at in (T0, T1, T2) for _ in range(2)]
    rng.shuffle(lines)
    stores = []
    for runs in ([lines], [lines[i::3] for i in range(3)]):
        store = new_store(spark)
        rows = spark.createDataFrame(source, schema.FEED)
        if raw_loaded:
            jobs.ingest_feed(spark, rows, store)
            jobs.full_refresh(spark, store)
        else:
            jobs.write_staging(feed_ops.latest_versions(rows).select(*schema.STAGING.names), store)
        merge(spark, store, *runs)
        stores.append(sorted(map(str, jobs.with_arrivals(spark, store).collect())))
    assert stores[0] == stores[1] and {"a", "b", "c"} <= {row.split("'")[1] for row in stores[0]}


def test_first_merge_can_be_repeated_after_a_stop(spark):
    """A trip that only the feed has must not count as a source trip when its first merge is run again."""
    store = new_store(spark)
    jobs.write_staging(feed_ops.latest_versions(spark.createDataFrame([EARLY], schema.FEED)).select(*schema.STAGING.names), store)
    new = [line("n", total="6.00", at=T1), line("a", total="6.00", at=T1)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jobs, "merge_into_staging", stop_after(jobs.merge_into_staging))
        with pytest.raises(Stopped):
            merge(spark, store, new)
    merge(spark, store, new)
    assert totals(spark, store) == {"a": 6, "n": 6}
    merge(spark, store, [OTHER_HALF, line("n", total="7.00", at=T1)])
    assert totals(spark, store) == {"a": 5}


def test_log_of_many_small_merges_is_compacted(spark, monkeypatch):
    monkeypatch.setattr(jobs, "FEED_LOG_FILES", 2)
    store, log = new_store(spark), lambda: tables.read_path(spark, store.feed_arrivals, schema.FEED_ARRIVALS)
    merge(spark, store, [EARLY], [HALF])
    assert len(log().inputFiles()) == 2
    with monkeypatch.context() as patch, pytest.raises(Stopped):  # the new log is noted, but the old one still there
        patch.setattr(jobs, "_swap", stop)
        merge(spark, store, [HALF])
    merge(spark, store, [OTHER_HALF])
    assert totals(spark, store) == {"a": 5}
    assert len(log().inputFiles()) == 2 and log().count() == 3  # two compacted arrivals, and the second part of one
    jobs.compact_feed_log(spark, store)
    assert log().count() == 2
    merge(spark, store, [OTHER_HALF])
    assert totals(spark, store) == {"a": 5}


def test_refresh_leaves_other_trips_of_the_log_out_before_the_shuffle(spark):
    store = new_store(spark)
    merge(spark, store, [EARLY, line("b", total="1.00", at=T0)])
    versions = jobs._feed_versions(spark, store, spark.createDataFrame([("b",), ("c",), ("b",)], "trip_id string"))
    assert [r.trip_id for r in versions.collect()] == ["b"]
    plan = versions._jdf.queryExecution().optimizedPlan().toString().split("\n")
    first_grouping = max(i for i, row in enumerate(plan) if "Aggregate" in row and "received_at" in row)
    assert first_grouping < next(i for i, row in enumerate(plan) if "Join LeftSemi" in row)


def test_known_trips_are_not_sent_to_every_executor(spark, monkeypatch):
    store, plans, stage = new_store(spark), {}, jobs.stage
    monkeypatch.setattr(jobs, "stage", lambda df, store, purpose, *args: plans.update({purpose: df._jdf.queryExecution().sparkPlan().toString()}) or stage(df, store, purpose, *args))
    merge(spark, store, [EARLY], [LATE])
    assert "SortMergeJoin" in plans["feed-first"]
