"""Reports over the marts: trend, distribution, period and top-k views.

They read the marts, which hold one row per day (or per day and payment
type), so their inputs stay small however many trips the store holds. Ties
are broken on the remaining key columns so that every limit is deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F, types as T

from tripmart.functions import dates
from tripmart.operators.transforms import between_dates
from tripmart.schema import AMOUNT


def payment_distribution(payment: DataFrame, start=None, end=None) -> DataFrame:
    """Trips per payment type, busiest first (ties by type). Counts, not shares.

    With ``start`` and ``end`` only that date range (ends included) counts.
    """
    if start is not None or end is not None:
        payment = between_dates(payment, start, end)
    return (
        payment.groupBy("payment_type")
        .agg(F.sum("trips_cnt").cast(T.LongType()).alias("trips_cnt"))
        .orderBy(F.desc("trips_cnt"), F.asc("payment_type"))
    )


def payment_counts(payment: DataFrame) -> DataFrame:
    """Date, payment type and trip count of the payment mart, unordered."""
    return payment.select("trip_date", "payment_type", "trips_cnt")


def available_period(daily: DataFrame) -> DataFrame:
    """First and last date of the daily mart; one row of NULLs when it is empty."""
    return daily.agg(F.min("trip_date").alias("min_date"), F.max("trip_date").alias("max_date"))


def daily_trend(daily: DataFrame, start=None, end=None) -> DataFrame:
    """Daily trip counts, oldest first, optionally within a date range."""
    if start is not None or end is not None:
        daily = between_dates(daily, start, end)
    return daily.select("trip_date", "trips_cnt").orderBy("trip_date")


def latest_days(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recent daily mart rows, newest first."""
    return daily.orderBy(F.desc("trip_date")).limit(n)


def latest_payment_rows(payment: DataFrame, n: int = 20) -> DataFrame:
    """Payment mart rows, newest day first, then busiest, then by type."""
    return payment.orderBy(F.desc("trip_date"), F.desc("trips_cnt"), F.asc("payment_type")).limit(n)


def top_payment_days(payment: DataFrame, n: int = 10, start=None, end=None) -> DataFrame:
    """The ``n`` busiest (day, payment type) pairs, optionally within a range."""
    if start is not None or end is not None:
        payment = between_dates(payment, start, end)
    return payment.orderBy(F.desc("trips_cnt"), F.asc("trip_date"), F.asc("payment_type")).limit(n)


def resolve_selection(selection) -> tuple[dt.date | None, dt.date | None, bool]:
    """Normalise a dashboard date selection.

    Returns ``(start, end, complete)``. A pair of dates is complete and used
    as given; anything else (one date, none) is incomplete.
    """
    if isinstance(selection, (list, tuple)) and len(selection) == 2 and all(s is not None for s in selection):
        return dates.parse_day(selection[0]), dates.parse_day(selection[1]), True
    return None, None, False


def select_period(daily: DataFrame, selection=None, whole_period_default: bool = True) -> DataFrame:
    """Resolve a dashboard selection to one row ``(start_date, end_date)``.

    A pair of dates is used as given. No selection gives the mart's whole
    period; an incomplete selection (a single date) falls back to the latest
    mart day, not the day picked. Only the one-row period aggregate of the
    mart is involved, never trip rows.
    """
    start, end, complete = resolve_selection(selection)
    spark = daily.sparkSession
    if complete:
        return spark.createDataFrame([(start, end)], "start_date date, end_date date")
    bounds = available_period(daily)
    none_picked = selection is None or (isinstance(selection, (list, tuple)) and len(selection) == 0)
    if none_picked and whole_period_default:
        return bounds.select(F.col("min_date").alias("start_date"), F.col("max_date").alias("end_date"))
    return bounds.select(F.col("max_date").alias("start_date"), F.col("max_date").alias("end_date"))


def resolve_period(daily: DataFrame, selection=None) -> tuple[dt.date | None, dt.date | None]:
    """The dashboard's (start, end) for a selection, as two dates.

    Only the one-row period of the mart reaches the driver, so the range can
    then filter the mart as literals and prune its date partitions.
    """
    row = select_period(daily, selection, whole_period_default=False).first()
    return (row["start_date"], row["end_date"]) if row else (None, None)


def trend_tile(daily: DataFrame, selection=None) -> DataFrame:
    """The dashboard trend tile: daily trips within the resolved selection, oldest first.

    An incomplete selection falls back to the latest mart day.
    """
    start, end = resolve_period(daily, selection)
    return daily_trend(daily, start, end) if start is not None else daily_trend(daily.where(F.lit(False)))


def payment_tile(payment: DataFrame, daily: DataFrame, selection=None) -> DataFrame:
    """The dashboard payment tile: trips per payment type within the resolved
    selection, busiest first; an incomplete selection means the latest day.
    Empty marts give no rows."""
    start, end = resolve_period(daily, selection)
    if start is None:
        return payment_distribution(payment.where(F.lit(False)))
    return payment_distribution(payment, start, end)


def period_summary(daily: DataFrame, start, end) -> DataFrame:
    """Days, trips and revenue of the daily mart over a date range, as one row.

    A reversed range gives 0 days, 0 trips and NULL revenue.
    """
    s, e = dates.parse_day(start), dates.parse_day(end)
    return between_dates(daily, s, e).agg(
        F.lit(s).alias("start_date"),
        F.lit(e).alias("end_date"),
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("trips_cnt"), F.lit(0)).cast(T.LongType()).alias("trips_cnt"),
        F.sum("revenue_total").cast(AMOUNT).alias("revenue_total"),
    )


def reconcile_marts(staging: DataFrame, daily: DataFrame, payment: DataFrame) -> DataFrame:
    """Per trip date, staging rows against both marts' trips and revenue.

    Each side is first reduced to one row per date, so the two joins combine
    inputs of one row per day and never shuffle trip rows twice.
    """
    s = staging.groupBy("trip_date").agg(F.count(F.lit(1)).alias("staging_rows"))
    d = daily.select(
        "trip_date",
        F.col("trips_cnt").alias("daily_trips"),
        F.col("revenue_total").alias("daily_revenue"),
    )
    p = payment.groupBy("trip_date").agg(
        F.sum("trips_cnt").cast(T.LongType()).alias("payment_trips"),
        F.sum("revenue_total").cast(AMOUNT).alias("payment_revenue"),
    )
    return (
        s.join(d, "trip_date", "full_outer")
        .join(p, "trip_date", "full_outer")
        .select(
            "trip_date",
            F.coalesce("staging_rows", F.lit(0)).cast(T.LongType()).alias("staging_rows"),
            F.coalesce("daily_trips", F.lit(0)).cast(T.LongType()).alias("daily_trips"),
            F.coalesce("payment_trips", F.lit(0)).cast(T.LongType()).alias("payment_trips"),
            "daily_revenue",
            "payment_revenue",
        )
    )


def compare_daily(before: DataFrame, after: DataFrame) -> DataFrame:
    """Daily trips and revenue before and after a change, per date present in either."""
    b = before.select(
        "trip_date", F.col("trips_cnt").alias("trips_before"), F.col("revenue_total").alias("revenue_before")
    )
    a = after.select(
        "trip_date", F.col("trips_cnt").alias("trips_after"), F.col("revenue_total").alias("revenue_after")
    )
    return b.join(a, "trip_date", "full_outer").select(
        "trip_date",
        F.coalesce("trips_before", F.lit(0)).cast(T.LongType()).alias("trips_before"),
        F.coalesce("trips_after", F.lit(0)).cast(T.LongType()).alias("trips_after"),
        "revenue_before",
        "revenue_after",
    )


def selection_cases(daily: DataFrame, picked: dt.date, pair: tuple) -> DataFrame:
    """The resolved period for the three selection kinds: none, a single date, a pair."""
    none = select_period(daily, None).select(F.lit("none").alias("selection"), "*")
    single = select_period(daily, [picked]).select(F.lit("single").alias("selection"), "*")
    both = select_period(daily, list(pair)).select(F.lit("pair").alias("selection"), "*")
    return none.unionByName(single).unionByName(both)


def both_reports(daily: DataFrame, payment: DataFrame) -> DataFrame:
    """Trips per payment type, busiest first, and trips per date, oldest first, in one table: report, label and trips_cnt."""
    types = payment_distribution(payment).select(F.lit("categorical_payment_distribution").alias("report"), F.col("payment_type").alias("label"), "trips_cnt")
    days = daily.select(F.lit("temporal_daily_trend").alias("report"), dates.dashed_key("trip_date").alias("label"), "trips_cnt")
    busiest = F.when(F.col("report") == "categorical_payment_distribution", -F.col("trips_cnt"))
    return types.unionByName(days).orderBy("report", busiest, "label")
