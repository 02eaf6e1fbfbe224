"""Repairs on small stores: what they change, what they leave alone, and that a repeated run changes nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of, sql_rows
from tests.test_stopped_runs import Stopped, stop, stop_after
from tripmart.functions import dates
from tripmart.operators import transforms
from tripmart.plans import jobs, repair
from tripmart.sources import files, tables
from tripmart.workloads import feed as feed_jobs
from tripmart.workloads.common import new_store

LAYERS = ("raw", "staging", "daily_mart", "payment_mart")
COLUMNS = "trip_id string, trip_start_timestamp timestamp, trip_end_timestamp timestamp, trip_seconds long, trip_miles double, fare double, tips double, tolls double, extras double, trip_total double, payment_type string, company string, delivered_at timestamp"


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc)


def source(spark, *trips):
    """Trips from (trip_id, day of January 2024 or None, day of delivery)."""
    rows = [(key, day and at(day), None, 60, *[1.0] * 5, 2.5, "Cash", None, at(delivered)) for key, day, delivered in trips]
    return spark.createDataFrame(rows, COLUMNS)


def content(spark, store) -> dict:
    return {layer: sorted(map(str, tables.read_table(spark, store.root, layer).collect())) for layer in LAYERS}


def written(store, layer: str, day: int) -> set[str]:
    return set(os.listdir(f"{store.path(layer).removeprefix('file:')}/trip_date=2024-01-{day:02}"))


TRIPS = [("a", 1, 1), ("b", 1, 9), ("c", 2, 2), ("d", 3, 9), ("d2", 3, 9), ("e", None, 9), (None, 2, 2)]


def test_only_stale_dates_are_repaired(spark):
    store, trips = new_store(spark, "test-repair"), source(spark, *TRIPS[:6])
    jobs.load_all(spark, trips, store)
    jobs.write_staging(transforms.staging_of_source(trips.where("delivered_at < '2024-01-05'")), store)
    jobs.build_marts(spark, store)
    complete = written(store, "staging", 2)
    found = repair.repair_stale_dates(spark, store)
    assert sorted(map(tuple, found.collect())) == [(dt.date(2024, 1, 1), 1, 2, 2), (dt.date(2024, 1, 3), 2, 2, 2)]
    assert written(store, "staging", 2) == complete
    after = content(spark, store)
    assert repair.repair_stale_dates(spark, store).count() == 0 and content(spark, store) == after
    jobs.full_refresh(spark, store)
    jobs.build_marts(spark, store)
    assert content(spark, store) == after


def test_a_value_in_the_wrong_column_is_found(spark):
    store, trips = new_store(spark, "test-repair"), source(spark, *TRIPS[:3])
    jobs.load_all(spark, trips.withColumn("tips", F.lit(None).cast("double")), store)
    jobs.write_staging(transforms.staging_of_source(trips.withColumn("fare", F.lit(None).cast("double"))), store)
    assert sorted((r.trip_date.day, r.missing_rows) for r in repair.repair_stale_dates(spark, store).collect()) == [(1, 2), (2, 1)]


def test_new_deliveries_are_set_aside_once(spark, monkeypatch):
    store, trips, kept, stage = new_store(spark, "test-late"), source(spark, *TRIPS[:5]), [], jobs.stage
    monkeypatch.setattr(jobs, "stage", lambda *args: kept.append(args[2]) or stage(*args))
    for since, until in ((None, at(5)), (at(5), None)):
        repair.load_delivered(spark, trips, store, since, until)
    assert kept.count("delivered") == 2 and "delivered-new" not in kept
    repair.load_delivered(spark, trips, store, None, None)
    assert "delivered-new" in kept and tables.read_raw(spark, store).count() == 5


def test_restore_uses_complete_folders_only(spark):
    store, trips = new_store(spark, "test-restore"), source(spark, *TRIPS[:6])
    rows = transforms.to_raw(transforms.with_start_time(trips)).withColumn("date", dates.utc_date("trip_start_timestamp"))
    tables.write_table(rows.where("date <> '2024-01-02'"), store.lake, "date")
    os.mkdir(f"{store.lake.removeprefix('file:')}/date=2024-01-03/_temporary")  # as a stopped export leaves it
    got = sorted(map(tuple, repair.restore_from_lake(spark, trips, store).collect()))
    assert [(r[0].day, *r[1:5], int(r[5])) for r in got] == [(1, "lake", 2, 2, 2, 5), (2, "source", 1, 1, 1, 2), (3, "source", 2, 2, 2, 5)]
    after = content(spark, store)
    repair.restore_from_lake(spark, trips, store)
    assert content(spark, store) == after
    assert tables.read_lake(spark, store.lake).count() == 5


@pytest.mark.parametrize("where", [None, (tables, "write_table", True), (jobs, "replace_dates", False)], ids=["no stop", "after raw", "before staging"])
def test_late_trips_are_added_once(spark, where):
    store, trips = new_store(spark, "test-late"), source(spark, *TRIPS)
    trips = trips.where("trip_id is not null or trip_start_timestamp is null")
    first = repair.load_delivered(spark, trips, store, None, at(5))
    assert sorted((r.trip_date.day, r.new_trips, r.trips_cnt) for r in first.collect()) == [(1, 1, 1), (2, 1, 1)]
    if where:
        module, name, works = where
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(module, name, stop_after(getattr(module, name)) if works else stop)
            with pytest.raises(Stopped):
                repair.load_delivered(spark, trips, store, at(5), None)
    late = sorted((r.trip_date.day, r.new_trips, r.trips_cnt) for r in repair.load_delivered(spark, trips, store, at(5), None).collect())
    assert late == ([(1, 0, 2), (3, 0, 2)] if where else [(1, 1, 2), (3, 2, 2)])
    after = content(spark, store)
    assert repair.load_delivered(spark, trips, store, at(5), None).count() == 0 and content(spark, store) == after
    assert len(after["staging"]) == 5 and tables.read_lake(spark, store.lake).count() == 5


def test_trips_without_an_id_are_loaded_once_and_reported(spark):
    store, trips = new_store(spark, "test-late-keyless"), source(spark, *TRIPS)
    for _ in range(2):
        with pytest.raises(RuntimeError, match="trip_id"):
            repair.load_delivered(spark, trips, store, None, None)
    assert tables.read_raw(spark, store).count() == 6


def test_version_history(spark, small_dir, odd_dir):
    got = feed_jobs.trip_version_history(spark, small_dir)
    assert_same_rows(rows_of(got), sql_rows(small_dir, feed_jobs.TRIP_VERSION_HISTORY_SQL))
    current = got.where("valid_to is null").drop("version_no", "valid_from", "valid_to")
    merged = sql_rows(small_dir, feed_jobs.MERGE_FEED_INTO_STAGING_SQL)
    assert_same_rows(rows_of(current.select("trip_id", "trip_start_timestamp", "trip_end_timestamp", "trip_date", *current.columns[4:])), merged)
    assert feed_jobs.trip_version_history(spark, odd_dir).groupBy("trip_id", "version_no").count().where("count > 1").isEmpty()


def test_rebuild_keeps_corrections(spark, small_dir):
    assert_same_rows(rows_of(feed_jobs.rebuild_with_corrections(spark, small_dir)), sql_rows(small_dir, feed_jobs.REBUILD_WITH_CORRECTIONS_SQL))


def test_finished_tables_are_marked_where_the_cluster_turns_marks_off(spark):
    store, conf = new_store(spark, "test-marks"), spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        jobs.first_load(spark, source(spark, *TRIPS[:3]), store)
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert all(files.has_table(spark, store.path(layer)) for layer in LAYERS)
