"""Marts and reports computed from the whole trip source.

These answer the two business questions: how demand changes over time
(daily trend, recent days, period totals) and how trips split across
payment types (distribution, busiest day and type pairs), with the
dashboard's date-range variants.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import marts, reports, transforms
from tripmart.workloads.common import daily_mart, payment_mart, staging, with_marts

REPORT_START = dt.date(2023, 12, 1)
REPORT_END = dt.date(2023, 12, 15)
TREND_START = dt.date(2023, 11, 10)
TREND_END = dt.date(2023, 11, 20)


def trips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mart: trips, mean miles, mean total and revenue per day."""
    return marts.trips_daily(staging(spark, data_dir))


TRIPS_DAILY_SQL = with_marts("SELECT * FROM d")


def payment_type_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment mart: trips and revenue per day and payment type."""
    return marts.payment_type_daily(staging(spark, data_dir))


PAYMENT_TYPE_DAILY_SQL = with_marts("SELECT * FROM p")


def payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per payment type over all days, busiest first."""
    return reports.payment_distribution(payment_mart(spark, data_dir))


PAYMENT_DISTRIBUTION_SQL = with_marts(
    "SELECT payment_type, CAST(sum(trips_cnt) AS BIGINT) AS trips_cnt FROM p "
    "GROUP BY payment_type ORDER BY trips_cnt DESC, payment_type"
)


def payment_distribution_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per payment type over 2023-12-01 to 2023-12-15, busiest first."""
    return reports.payment_distribution(payment_mart(spark, data_dir, REPORT_START, REPORT_END), REPORT_START, REPORT_END)


PAYMENT_DISTRIBUTION_RANGE_SQL = with_marts(
    "SELECT payment_type, CAST(sum(trips_cnt) AS BIGINT) AS trips_cnt FROM p "
    "WHERE trip_date BETWEEN DATE '2023-12-01' AND DATE '2023-12-15' "
    "GROUP BY payment_type ORDER BY trips_cnt DESC, payment_type"
)


def payment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, payment type and trip count of the payment mart."""
    return reports.payment_counts(payment_mart(spark, data_dir))


PAYMENT_FEED_SQL = with_marts("SELECT trip_date, payment_type, trips_cnt FROM p")


def available_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date of the daily mart."""
    return reports.available_period(daily_mart(spark, data_dir))


AVAILABLE_PERIOD_SQL = with_marts("SELECT min(trip_date) AS min_date, max(trip_date) AS max_date FROM d")


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trip counts, oldest first."""
    return reports.daily_trend(daily_mart(spark, data_dir))


DAILY_TREND_SQL = with_marts("SELECT trip_date, trips_cnt FROM d ORDER BY trip_date")


def daily_trend_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trip counts from 2023-11-10 to 2023-11-20, oldest first."""
    return reports.daily_trend(daily_mart(spark, data_dir, TREND_START, TREND_END), TREND_START, TREND_END)


DAILY_TREND_RANGE_SQL = with_marts(
    "SELECT trip_date, trips_cnt FROM d "
    "WHERE trip_date BETWEEN DATE '2023-11-10' AND DATE '2023-11-20' ORDER BY trip_date"
)


def date_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mart rows from 2023-11-10 to 2023-11-20, ends included."""
    return transforms.between_dates(daily_mart(spark, data_dir, TREND_START, TREND_END), TREND_START, TREND_END)


DATE_RANGE_FILTER_SQL = with_marts(
    "SELECT * FROM d WHERE trip_date BETWEEN DATE '2023-11-10' AND DATE '2023-11-20'"
)


def latest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most recent daily mart rows, newest first."""
    return reports.latest_days(daily_mart(spark, data_dir), 10)


LATEST_DAYS_SQL = with_marts("SELECT * FROM d ORDER BY trip_date DESC LIMIT 10")


def latest_payment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty payment mart rows, newest day first, then busiest."""
    return reports.latest_payment_rows(payment_mart(spark, data_dir), 20)


LATEST_PAYMENT_ROWS_SQL = with_marts(
    "SELECT * FROM p ORDER BY trip_date DESC, trips_cnt DESC, payment_type LIMIT 20"
)


def top_payment_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest (day, payment type) pairs."""
    return reports.top_payment_days(payment_mart(spark, data_dir), 10)


TOP_PAYMENT_DAYS_SQL = with_marts(
    "SELECT * FROM p ORDER BY trips_cnt DESC, trip_date, payment_type LIMIT 10"
)


def top_payment_days_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest (day, payment type) pairs from 2023-12-01 to 2023-12-15."""
    return reports.top_payment_days(payment_mart(spark, data_dir, REPORT_START, REPORT_END), 5, REPORT_START, REPORT_END)


TOP_PAYMENT_DAYS_RANGE_SQL = with_marts(
    "SELECT * FROM p WHERE trip_date BETWEEN DATE '2023-12-01' AND DATE '2023-12-15' "
    "ORDER BY trips_cnt DESC, trip_date, payment_type LIMIT 5"
)


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days, trips and revenue of the daily mart from 2023-12-01 to 2023-12-15."""
    return reports.period_summary(daily_mart(spark, data_dir, REPORT_START, REPORT_END), REPORT_START, REPORT_END)


PERIOD_SUMMARY_SQL = with_marts(
    "SELECT DATE '2023-12-01' AS start_date, DATE '2023-12-15' AS end_date, "
    "count(*) AS days, CAST(coalesce(sum(trips_cnt), 0) AS BIGINT) AS trips_cnt, "
    "CAST(sum(revenue_total) AS DECIMAL(38,9)) AS revenue_total "
    "FROM d WHERE trip_date BETWEEN DATE '2023-12-01' AND DATE '2023-12-15'"
)


def default_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's resolved period for no selection, a single date and a pair."""
    return reports.selection_cases(daily_mart(spark, data_dir), dt.date(2023, 12, 10), (REPORT_START, REPORT_END))


DEFAULT_PERIOD_SQL = with_marts(
    "SELECT 'none' AS selection, min(trip_date) AS start_date, max(trip_date) AS end_date FROM d "
    "UNION ALL SELECT 'single', max(trip_date), max(trip_date) FROM d "
    "UNION ALL SELECT 'pair', DATE '2023-12-01', DATE '2023-12-15'"
)


def dashboard_trend_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend tile for the single picked date 2023-12-10, which falls back to the latest day."""
    return reports.trend_tile(daily_mart(spark, data_dir), [dt.date(2023, 12, 10)])


DASHBOARD_TREND_TILE_SQL = with_marts(
    "SELECT trip_date, trips_cnt FROM d WHERE trip_date = (SELECT max(trip_date) FROM d) ORDER BY trip_date"
)


def dashboard_payment_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment tile for the selection 2023-12-01 to 2023-12-15."""
    return reports.payment_tile(payment_mart(spark, data_dir, REPORT_START, REPORT_END), daily_mart(spark, data_dir), (REPORT_START, REPORT_END))


DASHBOARD_PAYMENT_TILE_SQL = PAYMENT_DISTRIBUTION_RANGE_SQL


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: staging rows against both marts' trips and revenue."""
    s = staging(spark, data_dir)
    return reports.reconcile_marts(s, marts.trips_daily(s), marts.payment_type_daily(s))


MART_RECONCILIATION_SQL = with_marts(
    "SELECT d.trip_date, sc.staging_rows, d.trips_cnt AS daily_trips, pp.payment_trips, "
    "d.revenue_total AS daily_revenue, pp.payment_revenue FROM d "
    "JOIN (SELECT trip_date, count(*) AS staging_rows FROM s GROUP BY trip_date) sc USING (trip_date) "
    "JOIN (SELECT trip_date, CAST(sum(trips_cnt) AS BIGINT) AS payment_trips, "
    "CAST(sum(revenue_total) AS DECIMAL(38,9)) AS payment_revenue FROM p GROUP BY trip_date) pp USING (trip_date)"
)


def lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows inside the seven-day lookback counted back from 2023-12-20."""
    return transforms.within_lookback(staging(spark, data_dir, dt.date(2023, 12, 13)), dt.date(2023, 12, 20), 7)


LOOKBACK_FILTER_SQL = with_marts("SELECT * FROM s WHERE trip_date >= DATE '2023-12-13'")
