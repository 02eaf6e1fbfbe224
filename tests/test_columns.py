"""Column-level operators agree with DuckDB SQL, plus hand-made edge rows."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of, sql_rows
from tripmart.functions import casts, dates, text
from tripmart.workloads import columns as w

CASES = [
    ("source_scan", w.source_scan, w.SOURCE_SCAN_SQL),
    ("raw_projection", w.raw_projection, w.RAW_PROJECTION_SQL),
    ("key_mapping", w.key_mapping, w.KEY_MAPPING_SQL),
    ("day_filter", w.day_filter, w.DAY_FILTER_SQL),
    ("drop_null_start", w.drop_null_start, w.DROP_NULL_START_SQL),
    ("staging_projection", w.staging_projection, w.STAGING_PROJECTION_SQL),
    ("cast_string", w.cast_string, w.CAST_STRING_SQL),
    ("cast_integer", w.cast_integer, w.CAST_INTEGER_SQL),
    ("cast_decimal", w.cast_decimal, w.CAST_DECIMAL_SQL),
    ("cast_timestamp", w.cast_timestamp, w.CAST_TIMESTAMP_SQL),
    ("date_of_timestamp", w.date_of_timestamp, w.DATE_OF_TIMESTAMP_SQL),
    ("date_keys", w.date_keys, w.DATE_KEYS_SQL),
    ("date_offset", w.date_offset, w.DATE_OFFSET_SQL),
    ("normalize_dates", w.normalize_dates, w.NORMALIZE_DATES_SQL),
    ("default_category", w.default_category, w.DEFAULT_CATEGORY_SQL),
    ("check_not_null", w.check_not_null, w.CHECK_NOT_NULL_SQL),
    ("check_unique", w.check_unique, w.CHECK_UNIQUE_SQL),
    ("taxi_key_repeats", w.taxi_key_repeats, w.TAXI_KEY_REPEATS_SQL),
    ("missed_by_daily_ingest", w.missed_by_daily_ingest, w.MISSED_BY_DAILY_INGEST_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, mid_dir, name, fn, sql):
    assert_same_rows(rows_of(fn(spark, mid_dir)), sql_rows(mid_dir, sql))


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, fn, sql):
    assert_same_rows(rows_of(fn(spark, odd_dir)), sql_rows(odd_dir, sql))


def test_rounding_edges(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.1 + 0.2,), (12.35,), (None,)], "x double")
    got = df.select(casts.to_long_rounded("x").alias("i"), casts.to_amount("x").alias("d")).collect()
    assert [r.i for r in got] == [3, -3, 0, 12, None]
    assert [r.d for r in got][:4] == [
        decimal.Decimal("2.500000000"),
        decimal.Decimal("-2.500000000"),
        decimal.Decimal("0.300000000"),
        decimal.Decimal("12.350000000"),
    ]


@pytest.mark.parametrize("bad", [float("nan"), float("inf"), 1e30])
def test_amount_rejects_values_without_decimal_form(spark, bad):
    df = spark.createDataFrame([(bad,)], "x double")
    with pytest.raises(Exception):
        df.select(casts.to_amount("x")).collect()


def test_amount_rejects_text_that_is_no_number(spark):
    df = spark.createDataFrame([("x",)], "x string")
    with pytest.raises(Exception):
        df.select(casts.to_amount("x")).collect()


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2024, 1, 2, 0, 0, tzinfo=dt.timezone.utc),), (dt.datetime(2023, 12, 28, 23, 59, 59, 999999, tzinfo=dt.timezone.utc),)],
            "ts timestamp",
        )
        got = [r.d for r in df.select(dates.utc_date("ts").alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2024, 1, 2), dt.date(2023, 12, 28)]


def test_default_category_keeps_other_text(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("cash",)], "c string")
    assert [r[0] for r in df.select(casts.default_category("c")).collect()] == ["Unknown", "Unknown", " ", "cash"]


def test_lenient_dates(spark):
    df = spark.createDataFrame(
        [("2024-01-05",), ("2024-01-05 10:00:00",), (" 2024-01-06",), ("junk",), ("2024-02-30",), ("01/05/2024",), ("",), (None,)],
        "t string",
    )
    got = [r[0] for r in df.select(dates.lenient_date("t")).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 1, 6), None, None, None, None, None]


def test_dates_ignore_white_space_but_no_impossible_times(spark):
    texts = ["\t2024-01-05\n", "2024-01-05 10:00:00.5", "2024-01-05 99:99:99", "2024-01-05 23:59:59 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(dates.lenient_date("t")).collect()] == [dt.date(2024, 1, 5), None, None, dt.date(2024, 1, 5)]
    assert spark.createDataFrame([("2024-01-05\n",)], "t string").select(dates.strict_iso_date("t")).first()[0] is None


def test_integers_of_any_length_that_fit(spark):
    texts = ["9223372036854775807", "-9223372036854775808", "0000000000000000000042", "9223372036854775808", "1\n2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(text.long_from_text("t")).collect()] == [2**63 - 1, -(2**63), 42, None, None]


def test_strict_dates(spark):
    df = spark.createDataFrame([("2023-11-03",), ("2023-11-31",), (" 2023-11-06",), ("2023-12-05 00:00:00",), ("11/05/2023",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(dates.strict_iso_date("t")).collect()]
    assert got == [dt.date(2023, 11, 3), None, None, None, None, None, None]


def test_instant_text(spark):
    df = spark.createDataFrame(
        [
            ("2023-11-01 16:30:00",),
            ("2023-11-01T16:45:00Z",),
            ("2023-11-01T10:45:00-06:00",),
            ("2023-11-01 16:45:00.000",),
            (" 2023-11-01 16:45:00 ",),
            ("11/01/2023 04:45:00 PM",),
            ("2023-02-30 10:00:00",),
            ("",),
            (None,),
        ],
        "t string",
    )
    value, ok = text.parse_instant("t")
    got = [(r.v, r.ok) for r in df.select(value.alias("v"), ok.alias("ok")).collect()]
    at = dt.datetime(2023, 11, 1, 16, 45)
    assert got == [
        (dt.datetime(2023, 11, 1, 16, 30), True),
        (at, True),
        (at, True),
        (at, True),
        (at, True),
        (None, False),
        (None, False),
        (None, True),
        (None, True),
    ]


def test_number_text(spark):
    df = spark.createDataFrame([(" 12.5",), ("1,234.50",), ("NaN",), ("1.235",), ("9" * 30,), ("",), (None,), ("-3",)], "t string")
    value, ok = text.parse_amount_text("t")
    got = [(r.v, r.ok) for r in df.select(value.alias("v"), ok.alias("ok")).collect()]
    assert got == [
        (decimal.Decimal("12.500000000"), True),
        (None, False),
        (None, False),
        (decimal.Decimal("1.235000000"), True),
        (None, False),
        (None, True),
        (None, True),
        (decimal.Decimal("-3.000000000"), True),
    ]
    ints, iok = text.parse_long_text("t")
    got = [r.ok for r in df.select(iok.alias("ok")).collect()]
    assert got == [False, False, False, False, False, True, True, True]


def test_day_filter_reaches_the_scan(spark, mid_dir):
    plan = w.day_filter(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "trip_start_timestamp" in plan.split("PushedFilters")[1]
    assert F is not None


def test_amount_fails_without_ansi_too(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for bad in (1e30, float("nan")):
            with pytest.raises(Exception):
                spark.createDataFrame([(bad,)], "x double").select(casts.to_amount("x")).collect()
        ok = spark.createDataFrame([(1.5,), (None,)], "x double").select(casts.to_amount("x")).collect()
        assert [r[0] for r in ok] == [decimal.Decimal("1.500000000"), None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
