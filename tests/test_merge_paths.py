"""The merge gives the same staging whether the batch is broadcast or shuffled."""

from __future__ import annotations

import pytest

from tests.test_upsert import CASES, frame, new_store, triples
from tripmart import schema
from tripmart.operators import feed as feed_ops
from tripmart.operators import transforms
from tripmart.operators.upsert import AmbiguousMergeError, KeyFilter
from tripmart.plans import jobs
from tripmart.sources import files, tables
from tripmart.workloads.common import trips
from tripmart.workloads.feed import feed


@pytest.fixture()
def shuffled(monkeypatch):
    """Force the path taken by batches above the broadcast bound."""
    monkeypatch.setattr(jobs, "BROADCAST_KEY_LIMIT", 0)


@pytest.mark.parametrize("name,target,batch,want", CASES, ids=[c[0] for c in CASES])
def test_shuffled_merge_cases(spark, shuffled, name, target, batch, want):
    store = new_store(spark)
    jobs.write_staging(frame(spark, target), store)
    jobs.merge_into_staging(spark, store, frame(spark, batch))
    got = tables.read_table(spark, store.root, "staging")
    assert triples(got) == sorted(want, key=lambda t: (t[0] is None, t[0] or "", t[1], t[2]))


def test_shuffled_merge_detects_ambiguity(spark, shuffled):
    store = new_store(spark)
    jobs.write_staging(frame(spark, [("a", 1, 10)]), store)
    with pytest.raises(AmbiguousMergeError):
        jobs.merge_into_staging(spark, store, frame(spark, [("a", 2, 1), ("a", 2, 2)]))


def test_both_paths_agree_on_real_rows(spark, small_dir, monkeypatch):
    target = transforms.staging_of_source(trips(spark, small_dir))
    versions = feed_ops.latest_versions(feed(spark, small_dir)).select(*schema.STAGING.names)
    results = []
    for limit in (jobs.BROADCAST_KEY_LIMIT, 0):
        monkeypatch.setattr(jobs, "BROADCAST_KEY_LIMIT", limit)
        store = new_store(spark)
        jobs.write_staging(target, store)
        jobs.merge_into_staging(spark, store, versions)
        results.append(sorted(map(tuple, tables.read_table(spark, store.root, "staging").collect()), key=str))
    assert results[0] == results[1]


@pytest.fixture()
def looked_up(monkeypatch) -> list[int]:
    """How many batch rows each merge looks up in staging."""
    counts = []

    class Counted(KeyFilter):
        def __init__(self, keys, key, count):
            counts.append(count)
            super().__init__(keys, key, count)

    monkeypatch.setattr(jobs, "KeyFilter", Counted)
    return counts


def test_merge_looks_up_only_days_that_changed(spark, looked_up):
    store = new_store(spark)
    jobs.write_staging(frame(spark, [("a", 1, 10), ("b", 1, 20)]), store)
    days = jobs.merge_into_staging(spark, store, frame(spark, [("a", 1, 10), ("b", 1, 20), ("c", 2, 30)]))
    assert looked_up == [1] and len(days) == 1
    assert triples(tables.read_table(spark, store.root, "staging")) == [("a", 1, 10), ("b", 1, 20), ("c", 2, 30)]


def test_key_on_an_unchanged_day_is_still_ambiguous(spark, looked_up):
    store = new_store(spark)
    jobs.write_staging(frame(spark, [("a", 1, 10), ("b", 1, 20)]), store)
    with pytest.raises(AmbiguousMergeError):
        jobs.merge_into_staging(spark, store, frame(spark, [("a", 1, 10), ("b", 1, 20), ("a", 2, 30)]))
    assert looked_up == [1, 4 - 1]


def test_key_filter_loses_no_key(spark):
    keys = spark.range(0, 3000, 3).selectExpr("cast(id as string) as trip_id")
    maybe, others = KeyFilter(keys, "trip_id", 1000).split(spark.range(3000).selectExpr("cast(id as string) as trip_id"))
    assert maybe.join(keys, "trip_id").count() == 1000
    assert others.count() > 1800 and maybe.count() + others.count() == 3000


def test_rows_that_lie_by_date_are_rewritten_without_a_shuffle(spark, small_dir, monkeypatch):
    """A merge shuffles new rows and those it may replace on their way to scratch; a rebuild from raw shuffles nothing."""
    store, write, plans = new_store(spark), tables._write, []

    def noted(df, path, *rest):
        plans.append((path, df._jdf.queryExecution().optimizedPlan().toString()))
        write(df, path, *rest)

    jobs.load_all(spark, trips(spark, small_dir), store)
    monkeypatch.setattr(tables, "_write", noted)
    jobs.full_refresh(spark, store)
    rebuilt = tables.read_table(spark, store.root, "staging")
    want = sorted(map(tuple, transforms.staging_of_source(trips(spark, small_dir)).collect()), key=str)
    assert sorted(map(tuple, rebuilt.collect()), key=str) == want
    jobs.merge_feed(spark, feed(spark, small_dir), store)
    written = [plan for path, plan in plans if path == store.staging]
    assert len(written) == 2 and not any("Rebalance" in plan for plan in written)


def test_small_files_are_gathered_again(spark, monkeypatch):
    monkeypatch.setattr(files, "FEW_FILES", 0)
    store = new_store(spark)
    jobs.write_staging(frame(spark, [(str(i), 1, i) for i in range(20)]).repartition(5), store, placed=True)
    assert not files.well_filled(spark, store.staging)
    before = len(tables.read_table(spark, store.root, "staging").inputFiles())
    jobs.merge_into_staging(spark, store, frame(spark, [("0", 1, 100)]))
    after = tables.read_table(spark, store.root, "staging")
    assert before == 5 and len(after.inputFiles()) == 1 and after.count() == 20


def test_files_as_large_as_a_shuffle_makes_them_stay(spark, monkeypatch):
    monkeypatch.setattr(files, "FEW_FILES", 0)
    aim = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(aim)
    store = new_store(spark)
    jobs.write_staging(frame(spark, [(str(i), 1, i) for i in range(20)]).repartition(5), store, placed=True)
    try:
        spark.conf.set(aim, "16k")
        assert files.well_filled(spark, store.staging)
        spark.conf.set(aim, "1m")
        assert not files.well_filled(spark, store.staging)
    finally:
        spark.conf.set(aim, before)


def test_long_lists_of_trips_are_not_broadcast(spark, small_dir, monkeypatch):
    """Two feed merges give the same staging, and send no list of trip ids to every executor, where lists count as long."""
    lines, stage, plans, results = feed(spark, small_dir), jobs.stage, [], []

    def noted(df, *rest):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df, *rest)

    monkeypatch.setattr(jobs, "stage", noted)
    for longest in (jobs.SHORT_LIST, 0):
        monkeypatch.setattr(jobs, "SHORT_LIST", longest)
        store = new_store(spark)
        plans.clear()
        for part in ("received_at < '2023-12-01'", "received_at >= '2023-12-01'"):
            jobs.merge_lines(spark, lines.where(part), store)
        results.append(sorted(map(tuple, tables.read_table(spark, store.root, "staging").collect()), key=str))
        broadcast = [line for plan in plans for line in plan.splitlines() if "BroadcastExchange" in line and "input[0, string" in line]
        assert bool(broadcast) == (longest > 0)
    assert results[0] == results[1]
