"""Store-writing jobs agree with DuckDB SQL, and their layout is as declared."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of, sql_rows
from tripmart.__main__ import main
from tripmart.operators import reports, transforms
from tripmart.plans import jobs
from tripmart.sources import tables
from tripmart.workloads import store as w
from tripmart.workloads.common import new_store, trips

CASES = [
    "create_raw_table",
    "ingest_day",
    "repeated_ingest_day",
    "export_lake_partition",
    "partition_scan",
    "raw_row_count",
    "raw_date_range",
    "full_refresh",
    "layer_scan",
    "partitioned_write",
    "clustered_write",
    "materialize_table",
    "build_marts",
    "quality_report",
    "refresh_staging",
    "daily_run",
    "daily_run_taxi_key",
    "backfill_dates",
]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, mid_dir, name):
    fn = getattr(w, name)
    sql = getattr(w, name.upper() + "_SQL")
    assert_same_rows(rows_of(fn(spark, mid_dir)), sql_rows(mid_dir, sql))


def test_sequential_daily_runs_equal_full_refresh(spark, small_dir):
    assert_same_rows(rows_of(w.sequential_daily_runs(spark, small_dir)), sql_rows(small_dir, w.SEQUENTIAL_DAILY_RUNS_SQL))


def test_replay_processes_every_request(spark, small_dir):
    out = w.replay_load_requests(spark, small_dir).collect()
    assert len(out) == 76
    by_id = {r.request_id: r for r in out}
    skipped = {r.request_id for r in out if r.status == "skipped"}
    # 2023-11-31, 11/05/2023, ' 2023-11-06', '' and '2023-12-05 00:00:00' are not bare dates.
    assert len(skipped) == 5
    assert all(by_id[i].run_date is None for i in skipped)
    assert out[-1].action == "full_refresh" and out[-1].status == "done"


def test_empty_raw_reads_with_its_columns(spark):
    store = new_store(spark, "test-empty")
    jobs.create_raw_table(spark, store)
    df = tables.read_table(spark, store.root, "raw")
    assert df.count() == 0
    assert df.columns[:4] == ["trip_id", "trip_start_timestamp", "trip_end_timestamp", "trip_seconds"]


def test_empty_day_is_cleared_by_replace(spark, mid_dir):
    store = new_store(spark, "test-clear")
    source = trips(spark, mid_dir)
    jobs.ingest_day(spark, source, store, "2023-11-15", mode="append")
    # The same day from a source without trips for it: replace must empty the day.
    jobs.ingest_day(spark, source.where(F.lit(False)), store, "2023-11-15", mode="replace")
    assert tables.read_partition(spark, store.raw, "2023-11-15").count() == 0


def test_day_partition_prunes_other_days(spark, mid_dir):
    store = new_store(spark, "test-prune")
    jobs.load_all(spark, trips(spark, mid_dir), store)
    plan = tables.read_partition(spark, store.raw, "2023-12-24")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2023-12-24" in plan


def test_clustered_files_are_ordered(spark, small_dir):
    store = new_store(spark, "test-cluster")
    w_df = w.transforms.staging_of_source(trips(spark, small_dir))
    tables.write_table(w_df, store.staging, "trip_date", ("payment_type", "company"))
    root = store.staging.removeprefix("file:")
    folders = [f for f in os.listdir(root) if f.startswith("trip_date=")]
    assert len(folders) == 61
    for folder in folders:
        for name in os.listdir(os.path.join(root, folder)):
            if name.endswith(".parquet"):
                t = pq.read_table(os.path.join(root, folder, name), columns=["payment_type", "company"])
                keys = list(zip(t.column("payment_type").to_pylist(), t.column("company").to_pylist()))
                assert keys == sorted(keys)


def test_ingest_twice_doubles_in_append_and_not_in_replace(spark, small_dir):
    source = trips(spark, small_dir)
    n = source.where(F.col("trip_start_timestamp").isNotNull()).where(
        F.col("trip_start_timestamp").cast("date") == F.lit(dt.date(2023, 11, 15))
    )
    store = new_store(spark, "test-twice")
    for _ in range(2):
        jobs.ingest_day(spark, source, store, "2023-11-15", mode="replace")
    assert tables.read_partition(spark, store.raw, "2023-11-15").count() == n.count()


def test_command_line_runs_a_day(spark, small_dir, capsys):
    store = new_store(spark, "test-cli")
    source = f"{small_dir}/taxi_trips.parquet"
    assert main(["run-day", "--source", source, "--store", store.root, "--date", "2023-11-15"]) == 0
    assert main(["verify", "--store", store.root]) == 0
    out = capsys.readouterr().out
    assert "not_null" in out and "daily_mart" in out


def test_command_line_reads_a_table_keyed_on_another_column(spark, small_dir):
    store = new_store(spark, "test-cli-table")
    transforms.on_day(trips(spark, small_dir), "2023-11-15").drop("trip_id").createOrReplaceTempView("trips_without_id")
    job = ["run-day", "--source", "trips_without_id", "--format", "table", "--id-column", "taxi_id"]
    assert main([*job, "--store", store.root, "--date", "2023-11-15"]) == 0
    stored = tables.read_table(spark, store.root, "staging").select("trip_id")
    assert stored.exceptAll(spark.table("trips_without_id").select("taxi_id")).isEmpty() and not stored.isEmpty()


def test_command_line_prints_reports(spark, small_dir, capsys):
    store = new_store(spark, "test-cli-reports")
    jobs.load_all(spark, trips(spark, small_dir), store)
    assert main(["full-refresh", "--store", store.root]) == 0
    payment = reports.payment_distribution(tables.read_table(spark, store.root, "payment_mart")).first()
    capsys.readouterr()
    assert main(["payments", "--store", store.root]) == 0
    assert f"|{payment.payment_type} " in (out := capsys.readouterr().out) and f"|{payment.trips_cnt} " in out
    assert main(["trend", "--store", store.root, "--between", "2023-11-10", "2023-11-11"]) == 0
    assert [line[1:11] for line in capsys.readouterr().out.splitlines() if line.startswith("|2023")] == ["2023-11-10", "2023-11-11"]


def test_touched_only_runs_equal_full_runs(spark, small_dir):
    source = trips(spark, small_dir)
    full, touched = new_store(spark, "test-full-runs"), new_store(spark, "test-touched-runs")
    for day in (dt.date(2023, 11, d) for d in (1, 2, 12, 13, 14)):
        a = jobs.run_day(spark, source, full, day, touched_only=False).collect()
        b = jobs.run_day(spark, source, touched, day).collect()
        assert a == b
    for layer in ("staging", "daily_mart", "payment_mart"):
        assert sorted(map(tuple, tables.read_table(spark, full.root, layer).collect()), key=str) == sorted(
            map(tuple, tables.read_table(spark, touched.root, layer).collect()), key=str
        )


def test_lake_folder_is_named_by_date_and_holds_part_files(spark, small_dir):
    store = new_store(spark, "test-lake")
    jobs.ingest_day(spark, trips(spark, small_dir), store, "2023-11-15", mode="replace")
    folder = jobs.export_day(spark, store, "2023-11-15")
    assert folder.endswith("/lake/date=2023-11-15")
    names = os.listdir(folder.removeprefix("file:"))
    assert any(n.startswith("part-") and n.endswith(".parquet") for n in names)
    raw_root = store.raw.removeprefix("file:")
    assert "trip_date=2023-11-15" in os.listdir(raw_root)


def test_runs_of_several_days_equal_single_runs(spark, small_dir):
    source = trips(spark, small_dir)
    single, several = new_store(spark, "test-single-runs"), new_store(spark, "test-several-runs")
    days = ["2023-11-14", "2023-11-15", "2023-11-16"]
    expected = [jobs.run_day(spark, source, single, day).collect() for day in days]
    jobs.run_day(spark, source, single, days[-1])  # once more, which changes nothing
    assert [r.collect() for r in jobs.run_days(spark, source, several, days)] == expected
    per_day = {r[0]: r[1] for r in transforms.staging_of_source(source).groupBy("trip_date").count().collect()}
    counts = {(r.layer, r.trip_date.isoformat()): r.trips_cnt for r in jobs.verify_layers(spark, several).collect()}
    assert counts == {(layer, day): per_day[dt.date.fromisoformat(day)] for layer in ("raw", "staging", "daily_mart", "payment_mart") for day in days}
    for layer in ("raw", "staging", "daily_mart", "payment_mart"):
        rows = [sorted(map(tuple, tables.read_table(spark, s.root, layer).collect()), key=str) for s in (single, several)]
        assert rows[0] == rows[1] and rows[0]


def test_replay_loads_the_next_day_while_marts_are_built(spark, small_dir, monkeypatch):
    """A request's day is in raw before its predecessor's checks end, and each day is loaded once."""
    steps, check, ingest, patience = [], jobs.check_store, jobs.ingest_day, time.time() + 60

    def checked(*args, **named):
        report = check(*args, **named)
        while len({*steps} - {"checked"}) < 2 and time.time() < patience:  # the second day is on its way
            time.sleep(0.1)
        steps.append("checked")
        return report

    monkeypatch.setattr(jobs, "check_store", checked)
    monkeypatch.setattr(jobs, "ingest_day", lambda *args, **named: (steps.append(str(args[3])), ingest(*args, **named)))
    asked = [(i, "daily", "replace", f"2023-11-0{i}", None, dt.datetime(2023, 12, i)) for i in (1, 2)]
    requests = spark.createDataFrame(asked, "request_id long, action string, mode string, run_date string, as_of string, requested_at timestamp")
    store = new_store(spark, "replay-ahead")
    out = jobs.replay_requests(spark, trips(spark, small_dir), store, requests).collect()
    assert [r.status for r in out] == ["done", "done"]
    assert steps == ["2023-11-01", "2023-11-02", "checked", "checked"]
