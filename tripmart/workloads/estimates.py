"""Approximate, sampled and forecast views of trip demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import approx
from tripmart.workloads.common import STAGING_CTE, daily_mart, staging, trips


def approx_distinct_taxis_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: exact trips and the estimated number of distinct vehicles."""
    return approx.approx_distinct_taxis(trips(spark, data_dir))


def approx_trip_total_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: approximate median, 90th and 99th percentile of trip totals."""
    return approx.trip_total_percentiles(staging(spark, data_dir))


def sampled_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips estimated from a 10% Bernoulli sample of trips."""
    return approx.sampled_daily_trend(trips(spark, data_dir), 0.1)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip forecast for the seven days after the last loaded day."""
    return approx.demand_forecast(daily_mart(spark, data_dir), horizon=7)


DEMAND_FORECAST_SQL = (
    "WITH "
    + STAGING_CTE
    + """,
d AS (SELECT trip_date, count(*) AS trips_cnt FROM s GROUP BY trip_date),
last AS (SELECT max(trip_date) AS last_date FROM d),
w AS (SELECT dayofweek(trip_date) AS wd, avg(trips_cnt) AS m, count(*) AS n FROM d GROUP BY 1),
o AS (SELECT avg(trips_cnt) AS m, count(*) AS n FROM d),
f AS (SELECT CAST(last.last_date + INTERVAL (i) DAY AS DATE) AS trip_date FROM last, range(1, 8) r(i))
SELECT f.trip_date, CAST(coalesce(w.m, o.m) AS DOUBLE) AS trips_forecast, CAST(coalesce(w.n, o.n) AS BIGINT) AS basis_days,
       CASE WHEN w.m IS NOT NULL THEN 'same_weekday_mean' ELSE 'overall_mean' END AS method
FROM f LEFT JOIN w ON w.wd = dayofweek(f.trip_date), o"""
)
