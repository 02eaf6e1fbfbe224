"""Column-level operators over the trip source: scans, typing, casts,
date helpers, default categories and simple data checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripmart.functions import casts, dates
from tripmart.operators import quality, transforms
from tripmart.sources import tables
from tripmart.workloads.common import load, trips

RUN_DATE = dt.date(2023, 11, 15)

_RAW_SELECT = """
  trip_id, trip_start_timestamp, trip_end_timestamp, trip_seconds,
  CAST(trip_miles AS DECIMAL(38,9)) AS trip_miles, CAST(fare AS DECIMAL(38,9)) AS fare,
  CAST(tips AS DECIMAL(38,9)) AS tips, CAST(tolls AS DECIMAL(38,9)) AS tolls,
  CAST(extras AS DECIMAL(38,9)) AS extras, CAST(trip_total AS DECIMAL(38,9)) AS trip_total,
  payment_type, company"""


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve trip columns of the source, with its own types."""
    return tables.read_source(spark, f"{data_dir.rstrip('/')}/taxi_trips.parquet")


SOURCE_SCAN_SQL = (
    "SELECT trip_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, fare, tips, "
    "tolls, extras, trip_total, payment_type, company FROM taxi_trips"
)


def raw_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source row typed into the raw schema."""
    return transforms.to_raw(trips(spark, data_dir))


RAW_PROJECTION_SQL = f"SELECT {_RAW_SELECT} FROM taxi_trips"


def key_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose key is filled from the vehicle id, as the scheduled job did."""
    return transforms.to_raw(trips(spark, data_dir), id_column="taxi_id")


KEY_MAPPING_SQL = f"SELECT taxi_id AS trip_id, {_RAW_SELECT.split(',', 1)[1]} FROM taxi_trips"


def day_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source trips starting on 2023-11-15 (UTC)."""
    return transforms.select_source(transforms.on_day(trips(spark, data_dir), RUN_DATE))


DAY_FILTER_SQL = (
    f"{SOURCE_SCAN_SQL} WHERE trip_start_timestamp >= TIMESTAMPTZ '2023-11-15 00:00:00+00' "
    "AND trip_start_timestamp < TIMESTAMPTZ '2023-11-16 00:00:00+00'"
)


def drop_null_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that have a start time."""
    return transforms.with_start_time(transforms.to_raw(trips(spark, data_dir)))


DROP_NULL_START_SQL = f"{RAW_PROJECTION_SQL} WHERE trip_start_timestamp IS NOT NULL"


def staging_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row re-typed as a staging row (no filtering)."""
    return transforms.to_staging(transforms.to_raw(trips(spark, data_dir)))


STAGING_PROJECTION_SQL = (
    "SELECT trip_id, trip_start_timestamp, trip_end_timestamp, "
    "CAST(timezone('UTC', trip_start_timestamp) AS DATE) AS trip_date, trip_seconds, "
    "CAST(trip_miles AS DECIMAL(38,9)) AS trip_miles, CAST(fare AS DECIMAL(38,9)) AS fare, "
    "CAST(tips AS DECIMAL(38,9)) AS tips, CAST(tolls AS DECIMAL(38,9)) AS tolls, "
    "CAST(extras AS DECIMAL(38,9)) AS extras, CAST(trip_total AS DECIMAL(38,9)) AS trip_total, "
    "coalesce(nullif(payment_type, ''), 'Unknown') AS payment_type, "
    "coalesce(nullif(company, ''), 'Unknown') AS company FROM taxi_trips"
)


def cast_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup area ids as text."""
    return trips(spark, data_dir).select(
        "trip_id", casts.to_text("pickup_community_area").alias("pickup_area_text")
    )


CAST_STRING_SQL = "SELECT trip_id, CAST(pickup_community_area AS VARCHAR) AS pickup_area_text FROM taxi_trips"


def cast_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip miles rounded half away from zero to a 64-bit integer."""
    df = trips(spark, data_dir)
    return df.select("trip_id", casts.to_long_rounded("trip_miles", df.schema["trip_miles"].dataType).alias("miles_int"))


CAST_INTEGER_SQL = (
    "SELECT trip_id, CAST(sign(trip_miles) * floor(abs(CAST(trip_miles AS DECIMAL(38,9))) + 0.5) AS BIGINT) "
    "AS miles_int FROM taxi_trips"
)


def cast_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and money columns as exact decimal(38,9)."""
    from tripmart.schema import AMOUNT_COLUMNS

    return trips(spark, data_dir).select("trip_id", *[casts.to_amount(c, c).alias(c) for c in AMOUNT_COLUMNS])


CAST_DECIMAL_SQL = (
    "SELECT trip_id, CAST(trip_miles AS DECIMAL(38,9)) AS trip_miles, CAST(fare AS DECIMAL(38,9)) AS fare, "
    "CAST(tips AS DECIMAL(38,9)) AS tips, CAST(tolls AS DECIMAL(38,9)) AS tolls, "
    "CAST(extras AS DECIMAL(38,9)) AS extras, CAST(trip_total AS DECIMAL(38,9)) AS trip_total FROM taxi_trips"
)


def cast_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed start times as sent, and as instants when they read as one."""
    from tripmart.functions import text

    value, _ = text.parse_instant("trip_start_timestamp")
    return load(spark, data_dir, "trip_feed").select(
        F.col("trip_start_timestamp").alias("start_text"), value.alias("start_ts")
    )


CAST_TIMESTAMP_SQL = (
    "SELECT trip_start_timestamp AS start_text, CASE WHEN regexp_full_match(trim(trip_start_timestamp), "
    "'\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?') "
    "THEN TRY_CAST(trim(trip_start_timestamp) AS TIMESTAMPTZ) END AS start_ts FROM trip_feed"
)


def date_of_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC calendar date of each trip start."""
    return trips(spark, data_dir).select("trip_id", dates.utc_date("trip_start_timestamp").alias("trip_date"))


DATE_OF_TIMESTAMP_SQL = "SELECT trip_id, CAST(timezone('UTC', trip_start_timestamp) AS DATE) AS trip_date FROM taxi_trips"


def date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip date with its dashed and compact partition keys."""
    days = (
        trips(spark, data_dir)
        .select(dates.utc_date("trip_start_timestamp").alias("trip_date"))
        .where(F.col("trip_date").isNotNull())
        .distinct()
    )
    return days.select(
        "trip_date", dates.dashed_key("trip_date").alias("dashed"), dates.compact_key("trip_date").alias("compact")
    )


DATE_KEYS_SQL = (
    "SELECT DISTINCT CAST(timezone('UTC', trip_start_timestamp) AS DATE) AS trip_date, "
    "strftime(CAST(timezone('UTC', trip_start_timestamp) AS DATE), '%Y-%m-%d') AS dashed, "
    "strftime(CAST(timezone('UTC', trip_start_timestamp) AS DATE), '%Y%m%d') AS compact "
    "FROM taxi_trips WHERE trip_start_timestamp IS NOT NULL"
)


def date_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookback window start (as_of minus seven days) of each load request."""
    req = load(spark, data_dir, "load_requests")
    return (
        req.select("request_id", dates.strict_iso_date("as_of").alias("as_of"))
        .where(F.col("as_of").isNotNull())
        .select("request_id", "as_of", dates.days_before("as_of", 7).alias("lookback_start"))
    )


DATE_OFFSET_SQL = (
    "SELECT request_id, CAST(as_of AS DATE) AS as_of, CAST(CAST(as_of AS DATE) - INTERVAL 7 DAY AS DATE) "
    "AS lookback_start FROM load_requests "
    "WHERE regexp_full_match(as_of, '\\d{4}-\\d{2}-\\d{2}') AND TRY_CAST(as_of AS DATE) IS NOT NULL"
)


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load requests with their run date coerced to a date; unreadable ones dropped."""
    req = load(spark, data_dir, "load_requests").select("request_id", "run_date")
    return transforms.coerce_dates(req, "run_date")


NORMALIZE_DATES_SQL = (
    "SELECT request_id, TRY_CAST(substr(trim(run_date), 1, 10) AS DATE) AS run_date FROM load_requests "
    "WHERE regexp_full_match(trim(run_date), '\\d{4}-\\d{2}-\\d{2}( \\d{2}:\\d{2}:\\d{2}(\\.\\d+)?)?') "
    "AND TRY_CAST(substr(trim(run_date), 1, 10) AS DATE) IS NOT NULL"
)


def default_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment type and company with missing or empty values as 'Unknown'."""
    return trips(spark, data_dir).select(
        "trip_id",
        casts.default_category("payment_type").alias("payment_type"),
        casts.default_category("company").alias("company"),
    )


DEFAULT_CATEGORY_SQL = (
    "SELECT trip_id, coalesce(nullif(payment_type, ''), 'Unknown') AS payment_type, "
    "coalesce(nullif(company, ''), 'Unknown') AS company FROM taxi_trips"
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose vehicle id (the scheduled job's key) is NULL."""
    return quality.null_rows(trips(spark, data_dir), "taxi_id").select("trip_id")


CHECK_NOT_NULL_SQL = "SELECT trip_id FROM taxi_trips WHERE taxi_id IS NULL"


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed keys occurring in more than one line, with their count."""
    return quality.duplicate_values(load(spark, data_dir, "trip_feed"), "trip_id", "occurrences")


CHECK_UNIQUE_SQL = (
    "SELECT trip_id, count(*) AS occurrences FROM trip_feed WHERE trip_id IS NOT NULL "
    "GROUP BY trip_id HAVING count(*) > 1"
)


def taxi_key_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how often the vehicle id repeats."""
    from tripmart.operators import insights

    return insights.taxi_key_repeats(trips(spark, data_dir))


TAXI_KEY_REPEATS_SQL = """
WITH t AS (
  SELECT CAST(timezone('UTC', trip_start_timestamp) AS DATE) AS trip_date, taxi_id, count(*) AS n
  FROM taxi_trips WHERE trip_start_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT trip_date, CAST(sum(n) AS BIGINT) AS trips, count(taxi_id) AS distinct_taxis,
       CAST(coalesce(sum(n) FILTER (WHERE taxi_id IS NULL), 0) AS BIGINT) AS null_taxi_rows,
       CAST(coalesce(sum(n) FILTER (WHERE taxi_id IS NOT NULL AND n >= 2), 0) AS BIGINT) AS repeated_taxi_rows
FROM t GROUP BY trip_date
"""


def missed_by_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the span, trips delivered after that day's scheduled run."""
    from tripmart.operators import insights

    return insights.missed_by_daily_ingest(
        trips(spark, data_dir), load(spark, data_dir, "load_requests"), dt.date(2023, 11, 1), dt.date(2023, 12, 31)
    )


MISSED_BY_DAILY_INGEST_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS trip_date FROM range(DATE '2023-11-01', DATE '2024-01-01', INTERVAL 1 DAY) r(d)),
runs AS (
  SELECT CAST(run_date AS DATE) AS trip_date, min(requested_at) AS run_at FROM load_requests
  WHERE action = 'daily' AND regexp_full_match(run_date, '\\d{4}-\\d{2}-\\d{2}') AND TRY_CAST(run_date AS DATE) IS NOT NULL
  GROUP BY 1
),
t AS (SELECT CAST(timezone('UTC', trip_start_timestamp) AS DATE) AS trip_date, delivered_at FROM taxi_trips)
SELECT days.trip_date, count(t.trip_date) AS trips,
       count(*) FILTER (WHERE t.trip_date IS NOT NULL AND (runs.run_at IS NULL OR t.delivered_at > runs.run_at)) AS missed_rows
FROM days LEFT JOIN t USING (trip_date) LEFT JOIN runs ON runs.trip_date = days.trip_date
GROUP BY days.trip_date
"""
