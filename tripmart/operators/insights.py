"""Diagnostics about keys and load timing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F, types as T

from tripmart.functions import dates


def taxi_key_repeats(source: DataFrame) -> DataFrame:
    """Per UTC start date: trips, distinct vehicles, rows without a vehicle id,
    and rows whose vehicle id repeats that day.

    Any repeated row shows the vehicle id cannot serve as the trip key. The
    count per (date, vehicle) is aggregated partially before the shuffle, so
    a placeholder vehicle holding a large share of rows costs one row per task.
    """
    per_taxi = (
        source.where(F.col("trip_start_timestamp").isNotNull())
        .groupBy(dates.utc_date("trip_start_timestamp").alias("trip_date"), "taxi_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    has_taxi = F.col("taxi_id").isNotNull()
    return per_taxi.groupBy("trip_date").agg(
        F.sum("n").cast(T.LongType()).alias("trips"),
        F.count_if(has_taxi).cast(T.LongType()).alias("distinct_taxis"),
        F.coalesce(F.sum(F.when(~has_taxi, F.col("n"))), F.lit(0)).cast(T.LongType()).alias("null_taxi_rows"),
        F.coalesce(F.sum(F.when(has_taxi & (F.col("n") >= 2), F.col("n"))), F.lit(0))
        .cast(T.LongType())
        .alias("repeated_taxi_rows"),
    )


def daily_run_times(requests: DataFrame) -> DataFrame:
    """Per run date, the earliest request of a scheduled daily run.

    Only requests whose ``run_date`` is exactly a real ``YYYY-MM-DD`` day count.
    """
    return (
        requests.where(F.col("action") == F.lit("daily"))
        .select(dates.strict_iso_date("run_date").alias("trip_date"), "requested_at")
        .where(F.col("trip_date").isNotNull())
        .groupBy("trip_date")
        .agg(F.min("requested_at").alias("run_at"))
    )


def day_range(spark, start: dt.date, end: dt.date) -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("trip_date"))


def missed_by_daily_ingest(source: DataFrame, requests: DataFrame, start, end) -> DataFrame:
    """Per day, trips starting that day and those delivered after the day's run.

    The day's run time is its earliest daily request; a day that never ran
    misses all its trips. Trips are reduced per (date) before meeting the run
    times, which hold at most one row per day and are broadcast.
    """
    start, end = dates.parse_day(start), dates.parse_day(end)
    spark = source.sparkSession
    runs = daily_run_times(requests).where(F.col("trip_date").between(F.lit(start), F.lit(end)))
    trips = source.select(
        dates.utc_date("trip_start_timestamp").alias("trip_date"), "delivered_at"
    ).where(F.col("trip_date").between(F.lit(start), F.lit(end)))
    per_day = (
        trips.join(F.broadcast(runs), "trip_date", "left")
        .groupBy("trip_date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("run_at").isNull() | (F.col("delivered_at") > F.col("run_at"))).alias("missed_rows"),
        )
    )
    return (
        day_range(spark, start, end)
        .join(per_day, "trip_date", "left")
        .select(
            "trip_date",
            F.coalesce("trips", F.lit(0)).cast(T.LongType()).alias("trips"),
            F.coalesce("missed_rows", F.lit(0)).cast(T.LongType()).alias("missed_rows"),
        )
    )
