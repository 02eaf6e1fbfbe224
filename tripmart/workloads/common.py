"""Shared helpers for the ready-to-run jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import marts, transforms
from tripmart.sources import files
from tripmart.sources.tables import Store


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip source table."""
    return load(spark, data_dir, "taxi_trips")


def staging(spark: SparkSession, data_dir: str, *period: dt.date) -> DataFrame:
    """Staging rows of the trip source (lazy, not stored): all, or those of a
    period given by its first and, if it has one, its last day."""
    source = trips(spark, data_dir)
    return transforms.staging_of_source(transforms.starting_between(source, *period) if period else source)


def daily_mart(spark: SparkSession, data_dir: str, *period: dt.date) -> DataFrame:
    return marts.trips_daily(staging(spark, data_dir, *period))


def payment_mart(spark: SparkSession, data_dir: str, *period: dt.date) -> DataFrame:
    return marts.payment_type_daily(staging(spark, data_dir, *period))


def new_store(spark: SparkSession, purpose: str) -> Store:
    """A fresh, empty store under the shared work folder."""
    return Store(files.fresh_folder(spark, purpose))


# DuckDB text shared by the reference SQL of several jobs: staging rows of
# the trip source (UTC dates, exact decimals, default categories).
STAGING_CTE = """
s AS (
  SELECT trip_id,
         trip_start_timestamp,
         trip_end_timestamp,
         CAST(timezone('UTC', trip_start_timestamp) AS DATE) AS trip_date,
         trip_seconds,
         CAST(trip_miles AS DECIMAL(38,9)) AS trip_miles,
         CAST(fare AS DECIMAL(38,9)) AS fare,
         CAST(tips AS DECIMAL(38,9)) AS tips,
         CAST(tolls AS DECIMAL(38,9)) AS tolls,
         CAST(extras AS DECIMAL(38,9)) AS extras,
         CAST(trip_total AS DECIMAL(38,9)) AS trip_total,
         coalesce(nullif(payment_type, ''), 'Unknown') AS payment_type,
         coalesce(nullif(company, ''), 'Unknown') AS company
  FROM taxi_trips
  WHERE trip_start_timestamp IS NOT NULL
)"""


def exact_mean_sql(x: str) -> str:
    """DuckDB expression for the mean of a decimal(38,9) column rounded half
    away from zero to nine decimals (DuckDB's own avg returns a double)."""
    return (
        f"CAST(sign(sum({x})) * ((2 * CAST(abs(sum({x})) * 1000000000 AS HUGEINT) + count({x}))"
        f" // (2 * nullif(count({x}), 0))) AS DECIMAL(29,0)) * 0.000000001"
    )


DAILY_CTE = f"""
d AS (
  SELECT trip_date,
         count(*) AS trips_cnt,
         CAST({exact_mean_sql('trip_miles')} AS DECIMAL(38,9)) AS avg_trip_miles,
         CAST({exact_mean_sql('trip_total')} AS DECIMAL(38,9)) AS avg_trip_total,
         CAST(sum(trip_total) AS DECIMAL(38,9)) AS revenue_total
  FROM s GROUP BY trip_date
)"""

PAYMENT_CTE = """
p AS (
  SELECT trip_date, payment_type, count(*) AS trips_cnt,
         CAST(sum(trip_total) AS DECIMAL(38,9)) AS revenue_total
  FROM s GROUP BY trip_date, payment_type
)"""


def with_marts(body: str) -> str:
    """Reference SQL over the staging CTE ``s`` and both mart CTEs ``d``, ``p``."""
    return f"WITH {STAGING_CTE},{DAILY_CTE},{PAYMENT_CTE}\n{body.strip()}"
