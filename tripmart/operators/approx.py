"""Approximate and sampled views of the trips, and a simple demand forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F, types as T

from tripmart.functions import dates

#: Relative standard deviation asked of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
#: Accuracy of the quantile sketch: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_taxis(source: DataFrame) -> DataFrame:
    """Per UTC start date: exact trips and an estimate of distinct vehicles.

    The sketch merges partial states across tasks, so no vehicle id crosses
    the shuffle; at 1% relative standard deviation the estimate is within a
    few percent.
    """
    return (
        source.where(F.col("trip_start_timestamp").isNotNull())
        .groupBy(dates.utc_date("trip_start_timestamp").alias("trip_date"))
        .agg(
            F.count(F.lit(1)).cast(T.LongType()).alias("trips"),
            F.approx_count_distinct("taxi_id", DISTINCT_RSD).cast(T.LongType()).alias("taxis_approx"),
        )
    )


def trip_total_percentiles(staging: DataFrame) -> DataFrame:
    """Per trip date: non-null totals ``n`` and approximate p50, p90 and p99.

    Each percentile is one of the day's values, within a rank error of
    ``n / QUANTILE_ACCURACY``. Days with no non-null total give NULLs.
    """
    q = F.percentile_approx("trip_total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        staging.groupBy("trip_date")
        .agg(F.count("trip_total").cast(T.LongType()).alias("n"), q.alias("q"))
        .select(
            "trip_date",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def sampled_daily_trend(source: DataFrame, fraction: float = 0.1, seed: int | None = 17) -> DataFrame:
    """Estimated trips per UTC start date from a Bernoulli sample of trips.

    Each trip is kept independently with probability ``fraction``; the kept
    count is scaled back up. Days with no kept trip have no row.
    """
    kept = source.where(F.col("trip_start_timestamp").isNotNull()).sample(False, fraction, seed)
    return kept.groupBy(dates.utc_date("trip_start_timestamp").alias("trip_date")).agg(
        (F.count(F.lit(1)) / F.lit(fraction)).cast(T.DoubleType()).alias("trips_est")
    )


def demand_forecast(daily: DataFrame, horizon: int = 7) -> DataFrame:
    """Forecast trips for the ``horizon`` days after the last mart day.

    Seasonal-naive by weekday: each future day gets the mean trip count of
    the same weekday over the whole mart, or the mean of all days when that
    weekday has none. The mart holds one row per day;
    only its last date and one overall mean reach the driver, as literals.
    """
    spark = daily.sparkSession
    out_schema = "trip_date date, trips_forecast double, basis_days bigint, method string"
    last = daily.agg(F.max("trip_date")).first()[0]
    if last is None:
        return spark.createDataFrame([], out_schema)
    overall = daily.agg(F.avg("trips_cnt"), F.count(F.lit(1))).first()
    by_weekday = daily.groupBy(F.dayofweek("trip_date").alias("weekday")).agg(
        F.avg("trips_cnt").alias("weekday_mean"), F.count(F.lit(1)).alias("weekday_days")
    )
    future = spark.range(1).select(
        F.explode(F.sequence(F.lit(last + dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=horizon)))).alias(
            "trip_date"
        )
    )
    return (
        future.withColumn("weekday", F.dayofweek("trip_date"))
        .join(by_weekday, "weekday", "left")
        .select(
            "trip_date",
            F.coalesce("weekday_mean", F.lit(overall[0])).cast(T.DoubleType()).alias("trips_forecast"),
            F.coalesce("weekday_days", F.lit(overall[1])).cast(T.LongType()).alias("basis_days"),
            F.when(F.col("weekday_mean").isNotNull(), F.lit("same_weekday_mean"))
            .otherwise(F.lit("overall_mean"))
            .alias("method"),
        )
        .orderBy("trip_date")
    )
