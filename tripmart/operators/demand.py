"""Demand by company, hour of the week and day, and the vehicles' working shifts.

Trips without a start time are left out everywhere; all times are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from tripmart.functions import casts, dates
from tripmart.operators.transforms import with_start_time
from tripmart.schema import AMOUNT

#: A break of this many hours without a trip under way ends a shift.
SHIFT_BREAK_HOURS = 8

_SPACES = r"\p{IsWhite_Space}+"
_MICROS_PER_HOUR = 3_600_000_000


def _revenue(source: DataFrame) -> Column:
    return casts.to_amount("trip_total", "trip_total", source.schema["trip_total"].dataType)


def company_monthly_share(source: DataFrame) -> DataFrame:
    """Trips, revenue and share of all trips for each month and company.

    Names are one company if only case, white space at the ends or the length of inner
    white space tells them apart. The company is shown in its most frequent spelling
    of all months, of equally frequent ones in the first by code point. NULL and blank
    names count as ``'Unknown'``. Trips are reduced to one row for each month and
    spelling before names are compared.
    """
    trips = with_start_time(source)
    month = F.trunc(dates.utc_date("trip_start_timestamp"), "month")
    per_name = trips.groupBy(month.alias("month"), "company").agg(F.count(F.lit(1)).alias("trips_cnt"), F.sum(_revenue(source)).alias("revenue_total"))
    bare = F.trim(F.regexp_replace("company", _SPACES, " "))
    named = per_name.withColumn("company", F.when(bare != "", F.col("company")).otherwise(F.lit("Unknown")))
    named = named.withColumn("name", F.lower(F.trim(F.regexp_replace("company", _SPACES, " "))))
    spellings = named.groupBy("name", "company").agg(F.sum("trips_cnt").alias("n"))
    shown = spellings.groupBy("name").agg(F.min(F.struct(-F.col("n"), "company"))["company"].alias("shown"))
    per_company = named.groupBy("month", "name").agg(F.sum("trips_cnt").alias("trips_cnt"), F.sum("revenue_total").alias("revenue_total"))
    share = F.col("trips_cnt") / F.sum("trips_cnt").over(Window.partitionBy("month"))
    return per_company.join(shown, "name").select(
        "month", F.col("shown").alias("company"), "trips_cnt", F.col("revenue_total").cast(AMOUNT).alias("revenue_total"), share.alias("share")
    )


def _calendar(per_day: DataFrame) -> DataFrame:
    """Every date from the first to the last one in ``per_day``; none if it is empty."""
    period = per_day.agg(F.min("trip_date").alias("first"), F.max("trip_date").alias("last")).where("first is not null")
    return period.select(F.explode(F.sequence("first", "last")).alias("trip_date"))


def _weekday(day: str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(day) + 1).cast("int")


def hourly_demand_profile(source: DataFrame) -> DataFrame:
    """Trips for each weekday (1 is Monday) and hour, in all and on average over the weekday's dates.

    The period runs from the first to the last start date. Hours without trips have a row.
    """
    hour = F.pmod(F.floor(F.unix_micros("trip_start_timestamp") / _MICROS_PER_HOUR), F.lit(24)).cast("int")
    per_hour = with_start_time(source).groupBy(dates.utc_date("trip_start_timestamp").alias("trip_date"), hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    counts = per_hour.groupBy(_weekday("trip_date").alias("weekday"), "hour").agg(F.sum("n").alias("n"))
    days = _calendar(per_hour).groupBy(_weekday("trip_date").alias("weekday")).agg(F.count(F.lit(1)).alias("days"))
    grid = days.select("weekday", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), "days")
    trips_cnt = F.coalesce("n", F.lit(0)).cast(T.LongType())
    return grid.join(counts, ["weekday", "hour"], "left").select("weekday", "hour", "days", trips_cnt.alias("trips_cnt"), (trips_cnt / F.col("days")).alias("avg_trips"))


def unusual_days(source: DataFrame) -> DataFrame:
    """Trips of each date beside the usual number: the median of the period's other dates on that weekday.

    Dates without trips count as 0. ``usual_trips`` is NULL if there is no other such
    date, and ``ratio`` (trips by usual trips) is NULL then or if the usual number is 0.
    """
    per_day = with_start_time(source).groupBy(dates.utc_date("trip_start_timestamp").alias("trip_date")).agg(F.count(F.lit(1)).alias("n"))
    days = _calendar(per_day).join(per_day, "trip_date", "left").select("trip_date", F.coalesce("n", F.lit(0)).cast(T.LongType()).alias("trips_cnt"))
    # one number for each week of the period
    levels = days.withColumn("levels", F.array_sort(F.collect_list("trips_cnt").over(Window.partitionBy(F.weekday("trip_date")))))
    own = F.array_position("levels", F.col("trips_cnt")).cast("int")
    others = levels.withColumn("others", F.filter("levels", lambda x, i: i != own - 1))
    n = F.size("others")
    middle = lambda at: F.get("others", F.floor(at).cast("int"))
    usual = F.when(n > 0, (middle((n - 1) / 2) + middle(n / 2)) / 2)
    ratio = F.when(F.col("usual_trips") > 0, F.col("trips_cnt") / F.col("usual_trips"))
    return others.select("trip_date", "trips_cnt", usual.alias("usual_trips")).withColumn("ratio", ratio)


def vehicle_shifts(source: DataFrame) -> DataFrame:
    """Working shifts of each vehicle: start, end, trips and revenue.

    A shift ends where no trip of the vehicle is under way for SHIFT_BREAK_HOURS. A
    trip whose end is missing or before its start lasts only an instant. Trips without
    a vehicle id are left out.

    Two trips that start in the same block of so many hours always share a shift, so
    trips are first reduced to one row for each vehicle and block. What is then put in
    order for a vehicle grows with time but not with its trips, however many share an id.
    """
    start, end = F.unix_micros("trip_start_timestamp"), F.unix_micros("trip_end_timestamp")
    rest = SHIFT_BREAK_HOURS * _MICROS_PER_HOUR
    blocks = with_start_time(source).where(F.col("taxi_id") != "").groupBy("taxi_id", F.floor(start / rest).alias("block")).agg(
        F.min(start).alias("start"), F.max(F.greatest(start, F.coalesce(end, start))).alias("end"),
        F.count(F.lit(1)).alias("trips_cnt"), F.sum(_revenue(source)).alias("revenue_total"),
    )
    order = Window.partitionBy("taxi_id").orderBy("block")
    busy_until = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    shifts = blocks.withColumn("begins", F.coalesce(F.col("start") - busy_until >= rest, F.lit(True)).cast("int"))
    shifts = shifts.withColumn("shift", F.sum("begins").over(order))
    return shifts.groupBy("taxi_id", "shift").agg(
        F.timestamp_micros(F.min("start")).alias("shift_start"), F.timestamp_micros(F.max("end")).alias("shift_end"),
        F.sum("trips_cnt").alias("trips_cnt"), F.sum("revenue_total").cast(AMOUNT).alias("revenue_total"),
    ).drop("shift")
