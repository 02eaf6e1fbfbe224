"""Hand-built rows for cleaning, aggregation, lookback and data-check edges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tripmart import schema
from tripmart.operators import marts, quality, reports, transforms

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


# (trip_id, start, miles, total, payment_type, company); other columns NULL.
EDGE_ROWS = [
    ("t1", ts(2023, 12, 28, 0, 0), 1.0, 10.00, "Cash", "Alpha"),
    ("t2", ts(2023, 12, 28, 23, 59, 59, 999999), 2.0, 20.50, "Credit Card", "Alpha"),
    ("t3", ts(2023, 12, 28, 12, 0), 2.0, None, "", None),
    ("t4", ts(2023, 12, 29, 0, 0), None, 7.25, None, ""),
    ("t5", ts(2023, 12, 29, 8, 0), 0.0, -1.25, " ", "Beta"),
    ("t6", None, 9.0, 99.00, "Cash", "Beta"),
    ("t7", ts(2023, 12, 22, 0, 0), 3.0, 12.00, "cash", "Beta"),
    ("t8", ts(2023, 12, 21, 23, 59, 59), None, None, "Cash", "Alpha"),
]


@pytest.fixture()
def edge_source(spark):
    rows = [(i, s, s, 60, m, None, None, None, None, t, p, c) for (i, s, m, t, p, c) in EDGE_ROWS]
    return spark.createDataFrame(
        rows,
        "trip_id string, trip_start_timestamp timestamp, trip_end_timestamp timestamp, trip_seconds bigint, "
        "trip_miles double, fare double, tips double, tolls double, extras double, trip_total double, "
        "payment_type string, company string",
    )


def test_daily_mart_edges(edge_source):
    got = {r.trip_date: r for r in marts.trips_daily(transforms.staging_of_source(edge_source)).collect()}
    assert sorted(got) == [dt.date(2023, 12, 21), dt.date(2023, 12, 22), dt.date(2023, 12, 28), dt.date(2023, 12, 29)]
    r = got[dt.date(2023, 12, 21)]
    assert (r.trips_cnt, r.avg_trip_miles, r.avg_trip_total, r.revenue_total) == (1, None, None, None)
    r = got[dt.date(2023, 12, 28)]
    assert (r.trips_cnt, r.avg_trip_miles, r.avg_trip_total, r.revenue_total) == (3, D("1.666666667"), D("15.250000000"), D("30.500000000"))
    r = got[dt.date(2023, 12, 29)]
    assert (r.trips_cnt, r.avg_trip_miles, r.avg_trip_total, r.revenue_total) == (2, D("0E-9"), D("3.000000000"), D("6.000000000"))


def test_payment_distribution_edges(edge_source):
    payment = marts.payment_type_daily(transforms.staging_of_source(edge_source))
    got = [(r.payment_type, r.trips_cnt) for r in reports.payment_distribution(payment).collect()]
    assert got == [("Cash", 2), ("Unknown", 2), (" ", 1), ("Credit Card", 1), ("cash", 1)]


def test_lookback_and_ranges(edge_source):
    s = transforms.staging_of_source(edge_source)
    kept = sorted(r.trip_id for r in transforms.within_lookback(s, "2023-12-29", 7).collect())
    assert kept == ["t1", "t2", "t3", "t4", "t5", "t7"]
    daily = marts.trips_daily(s)
    assert transforms.between_dates(daily, "2023-12-22", "2023-12-28").count() == 2
    assert transforms.between_dates(daily, "2023-12-28", "2023-12-22").count() == 0


def test_exact_mean_is_rounded_once(spark):
    rows = [(dt.date(2024, 1, 1), D("0.00001"))] + [(dt.date(2024, 1, 1), D("0"))] * 20000
    df = spark.createDataFrame(rows, "trip_date date, trip_total decimal(38,9)")
    got = df.groupBy("trip_date").agg(marts.exact_mean("trip_total").alias("m")).first().m
    assert got == D("0E-9")


def test_period_summary_reversed_range(edge_source):
    daily = marts.trips_daily(transforms.staging_of_source(edge_source))
    r = reports.period_summary(daily, "2023-12-29", "2023-12-21").first()
    assert (r.days, r.trips_cnt, r.revenue_total) == (0, 0, None)


def test_selection_fallback(edge_source):
    daily = marts.trips_daily(transforms.staging_of_source(edge_source))
    assert [tuple(r) for r in reports.trend_tile(daily, [dt.date(2023, 12, 22)]).collect()] == [(dt.date(2023, 12, 29), 2)]
    whole = reports.select_period(daily, None).first()
    assert (whole.start_date, whole.end_date) == (dt.date(2023, 12, 21), dt.date(2023, 12, 29))


def staged(spark, edge_source):
    return transforms.staging_of_source(edge_source)


def report_of(spark, staging, daily=None, payment=None):
    build = lambda: (daily if daily is not None else marts.trips_daily(staging), payment if payment is not None else marts.payment_type_daily(staging))
    return {(r.table_name, r.column_name, r.check_name): r.failures for r in quality.quality_report(staging, build).collect()}


def test_all_checks_pass_on_clean_rows(spark, edge_source):
    got = report_of(spark, staged(spark, edge_source))
    assert len(got) == 7 and all(v == 0 for v in got.values())


def test_null_key_fails_staging_and_skips_marts(spark, edge_source):
    s = staged(spark, edge_source).withColumn("trip_id", F.when(F.col("trip_id") == "t1", None).otherwise(F.col("trip_id")))
    called = []
    report = quality.quality_report(s, lambda: called.append(1) or (None, None)).collect()
    assert [(r.column_name, r.failures) for r in report] == [("trip_id", 1), ("trip_date", 0), ("payment_type", 0)]
    assert not called


def test_repeated_key_is_not_a_staging_failure(spark, edge_source):
    s = staged(spark, edge_source).withColumn("trip_id", F.when(F.col("trip_id") == "t2", "t1").otherwise(F.col("trip_id")))
    assert all(v == 0 for v in report_of(spark, s).values())


def test_uniqueness_counts_values(spark, edge_source):
    s = staged(spark, edge_source)
    daily = marts.trips_daily(s)
    one = daily.where(F.col("trip_date") == F.lit(dt.date(2023, 12, 28)))
    tripled = daily.unionByName(one).unionByName(one)
    assert report_of(spark, s, daily=tripled)[("daily_mart", "trip_date", "unique")] == 1
    nulls = spark.createDataFrame([(None, 1, None, None, None)] * 2, schema.DAILY_MART)
    got = report_of(spark, s, daily=daily.unionByName(nulls))
    assert got[("daily_mart", "trip_date", "not_null")] == 2
    assert got[("daily_mart", "trip_date", "unique")] == 0


def test_duplicate_values_ignore_nulls_and_keep_case(spark):
    df = spark.createDataFrame([("a",), ("a",), ("A",), (" a",), ("",), ("",), (None,), (None,)], "k string")
    got = sorted((r.k, r.n) for r in quality.duplicate_values(df, "k", "n").collect())
    assert got == [("", 2), ("a", 2)]
