"""Keyed merge rules, on a stored staging table and as a pure operator."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tripmart import schema
from tripmart.operators import upsert
from tripmart.plans import jobs
from tripmart.sources import files, tables
from tripmart.sources.tables import Store


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def frame(spark, rows):
    """Staging rows from (trip_id, day of January 2024, trip_total) triples."""
    full = []
    for key, d, total in rows:
        start = dt.datetime(2024, 1, d, 12, 0, tzinfo=dt.timezone.utc)
        full.append(
            (key, start, start, day(d), 60, None, None, None, None, None, decimal.Decimal(total), "Cash", "Fleet")
        )
    return spark.createDataFrame(full, schema.STAGING)


def triples(df):
    return sorted(
        ((r.trip_id, r.trip_date.day, int(r.trip_total)) for r in df.collect()),
        key=lambda t: (t[0] is None, t[0] or "", t[1], t[2]),
    )


CASES = [
    ("update_keep_insert", [("a", 1, 10), ("b", 1, 20)], [("a", 1, 11), ("c", 2, 30)], [("a", 1, 11), ("b", 1, 20), ("c", 2, 30)]),
    ("row_moves", [("a", 1, 10)], [("a", 2, 11)], [("a", 2, 11)]),
    ("repeated_new_key", [("a", 1, 10)], [("b", 2, 1), ("b", 2, 2)], [("a", 1, 10), ("b", 2, 1), ("b", 2, 2)]),
    ("repeated_target_key", [("a", 1, 10), ("a", 2, 20)], [("a", 3, 30)], [("a", 3, 30), ("a", 3, 30)]),
    ("null_key", [(None, 1, 10)], [(None, 1, 10)], [(None, 1, 10), (None, 1, 10)]),
]


def new_store(spark) -> Store:
    return Store(files.fresh_folder(spark, "test-upsert"))


@pytest.mark.parametrize("name,target,batch,want", CASES, ids=[c[0] for c in CASES])
def test_stored_merge(spark, name, target, batch, want):
    store = new_store(spark)
    jobs.write_staging(frame(spark, target), store)
    jobs.merge_into_staging(spark, store, frame(spark, batch))
    got = tables.read_table(spark, store.root, "staging")
    assert triples(got) == sorted(want, key=lambda t: (t[0] is None, t[0] or "", t[1], t[2]))


@pytest.mark.parametrize("name,target,batch,want", CASES, ids=[c[0] for c in CASES])
def test_pure_merge(spark, name, target, batch, want):
    got = upsert.upsert(frame(spark, target), frame(spark, batch))
    assert triples(got) == sorted(want, key=lambda t: (t[0] is None, t[0] or "", t[1], t[2]))


def test_moved_rows_leave_their_old_date_on_disk(spark):
    store = new_store(spark)
    jobs.write_staging(frame(spark, [("a", 1, 10)]), store)
    jobs.merge_into_staging(spark, store, frame(spark, [("a", 2, 11)]))
    staging = tables.read_table(spark, store.root, "staging")
    assert staging.where(F.col("trip_date") == F.lit(day(1))).count() == 0


def test_ambiguous_merge_fails_before_writing(spark):
    store = new_store(spark)
    jobs.write_staging(frame(spark, [("a", 1, 10)]), store)
    with pytest.raises(upsert.AmbiguousMergeError):
        jobs.merge_into_staging(spark, store, frame(spark, [("a", 2, 1), ("a", 2, 2)]))
    assert triples(tables.read_table(spark, store.root, "staging")) == [("a", 1, 10)]
    with pytest.raises(upsert.AmbiguousMergeError):
        upsert.upsert(frame(spark, [("a", 1, 10)]), frame(spark, [("a", 2, 1), ("a", 2, 2)]))


def test_merging_the_same_unique_batch_twice_changes_nothing(spark):
    store = new_store(spark)
    jobs.write_staging(frame(spark, [("a", 1, 10), ("b", 2, 20)]), store)
    batch = frame(spark, [("a", 3, 11), ("c", 2, 30)])
    jobs.merge_into_staging(spark, store, batch)
    once = triples(tables.read_table(spark, store.root, "staging"))
    jobs.merge_into_staging(spark, store, batch)
    assert triples(tables.read_table(spark, store.root, "staging")) == once


def test_stored_merge_equals_pure_merge_on_real_rows(spark, small_dir):
    from tripmart.operators import feed as feed_ops
    from tripmart.operators import transforms
    from tripmart.workloads.common import trips
    from tripmart.workloads.feed import feed

    store = new_store(spark)
    target = transforms.staging_of_source(trips(spark, small_dir))
    jobs.write_staging(target, store)
    versions = feed_ops.latest_versions(feed(spark, small_dir)).select(*schema.STAGING.names)
    jobs.merge_into_staging(spark, store, versions)
    stored = tables.read_table(spark, store.root, "staging")
    pure = upsert.upsert(target, versions)
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, pure.collect()), key=str)
