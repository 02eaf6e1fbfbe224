"""Physical plans: column pruning, pushed filters and broadcast where intended."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripmart.plans import jobs
from tripmart.sources import tables
from tripmart.workloads import reports
from tripmart.workloads.common import new_store, trips


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_mart_reads_only_the_columns_it_needs(spark, small_dir):
    plan = plan_text(reports.trips_daily(spark, small_dir))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == "struct<trip_start_timestamp:timestamp,trip_miles:double,trip_total:double>"
    assert "IsNotNull(trip_start_timestamp)" in plan


def test_date_ranges_reach_the_scan(spark, small_dir):
    for job in (reports.payment_distribution_range, reports.daily_trend_range, reports.date_range_filter, reports.top_payment_days_range, reports.period_summary):
        scan = next(line for line in plan_text(job(spark, small_dir)).split("\n") if "FileScan" in line)
        assert "GreaterThanOrEqual(trip_start_timestamp" in scan and "LessThan(trip_start_timestamp" in scan


def test_daily_run_builds_marts_from_the_dates_it_changed(spark, small_dir, monkeypatch):
    store, source = new_store(spark, "test-plan-daily"), trips(spark, small_dir)
    jobs.backfill(spark, source, store, ["2023-11-01", "2023-11-02"])
    scans, totals = [], jobs.marts.day_payment_totals
    monkeypatch.setattr(jobs.marts, "day_payment_totals", lambda df: scans.append(plan_text(df)) or totals(df))
    jobs.run_day(spark, source, store, "2023-11-03")
    (scan,) = scans
    filters = scan.split("PartitionFilters: [")[1].split("]")[0]
    assert "2023-11-03" in filters and "2023-11-02" not in filters
