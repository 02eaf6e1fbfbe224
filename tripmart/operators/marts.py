"""The marts: totals per day, per day and payment type, and per day and area.

All are plain grouped aggregates, so Spark plans them as a partial
aggregate before the shuffle and a final one after it: only one small row
per (task, group) crosses the network, however skewed the days are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tripmart.schema import AMOUNT, AREA_COLUMNS


def exact_mean(c: str) -> Column:
    """Mean of the non-null values as ``decimal(38,9)``.

    Computed as sum over count so the result is rounded once, half away
    from zero, to nine decimals (``avg`` would round to 13 places first).
    NULL when there is no non-null value.
    """
    return F.try_divide(F.sum(c), F.count(c)).cast(AMOUNT)


def trips_daily(staging: DataFrame) -> DataFrame:
    """Daily mart: trips, mean miles, mean total and revenue per trip date.

    Counts include rows with NULL amounts; sums and means skip NULLs and are
    NULL for a day without any value. Days without trips have no row.
    """
    return staging.groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("trips_cnt"),
        exact_mean("trip_miles").alias("avg_trip_miles"),
        exact_mean("trip_total").alias("avg_trip_total"),
        F.sum("trip_total").cast(AMOUNT).alias("revenue_total"),
    )


def payment_type_daily(staging: DataFrame) -> DataFrame:
    """Payment mart: trips and revenue per trip date and payment type."""
    return staging.groupBy("trip_date", "payment_type").agg(
        F.count(F.lit(1)).alias("trips_cnt"),
        F.sum("trip_total").cast(AMOUNT).alias("revenue_total"),
    )


def areas_daily(staging: DataFrame) -> DataFrame:
    """Area mart: trips that begin and end in each area per trip date, and the revenue of those that begin there.

    A trip within one area counts in both. Trips without an area count under ``'Unknown'``.
    """
    pickup, dropoff = (F.coalesce(F.col(c).cast("string"), F.lit("Unknown")).alias("area") for c in AREA_COLUMNS)
    none = F.lit(None).cast(AMOUNT)
    begins = F.struct(pickup, F.lit(1).alias("pickup"), F.lit(0).alias("dropoff"), F.col("trip_total").alias("total"))
    ends = F.struct(dropoff, F.lit(0).alias("pickup"), F.lit(1).alias("dropoff"), none.alias("total"))
    return staging.select("trip_date", F.inline(F.array(begins, ends))).groupBy("trip_date", "area").agg(
        F.sum("pickup").alias("pickups"),
        F.sum("dropoff").alias("dropoffs"),
        F.sum("total").cast(AMOUNT).alias("revenue_total"),
    )


def day_payment_totals(staging: DataFrame) -> DataFrame:
    """Sums and counts per (trip_date, payment_type): one scan feeds both marts.

    Decimal sums are exact, so rolling these up per day gives the same means
    and revenue as aggregating the trips directly.
    """
    return staging.groupBy("trip_date", "payment_type").agg(
        F.count(F.lit(1)).alias("trips_cnt"),
        F.sum("trip_miles").alias("miles_sum"),
        F.count("trip_miles").alias("miles_n"),
        F.sum("trip_total").alias("total_sum"),
        F.count("trip_total").alias("total_n"),
    )


def daily_from_totals(totals: DataFrame) -> DataFrame:
    """The daily mart rolled up from :func:`day_payment_totals`."""
    return totals.groupBy("trip_date").agg(
        F.sum("trips_cnt").cast("bigint").alias("trips_cnt"),
        F.try_divide(F.sum("miles_sum"), F.sum("miles_n")).cast(AMOUNT).alias("avg_trip_miles"),
        F.try_divide(F.sum("total_sum"), F.sum("total_n")).cast(AMOUNT).alias("avg_trip_total"),
        F.sum("total_sum").cast(AMOUNT).alias("revenue_total"),
    )


def payment_from_totals(totals: DataFrame) -> DataFrame:
    """The payment mart taken from :func:`day_payment_totals`."""
    return totals.select(
        "trip_date",
        "payment_type",
        F.col("trips_cnt").cast("bigint").alias("trips_cnt"),
        F.col("total_sum").cast(AMOUNT).alias("revenue_total"),
    )
