"""Table schemas of the trip store.

Four layers hold trips: ``raw`` (typed copies of source rows, stored by the
UTC start date), ``staging`` (cleaned trips keyed by ``trip_id``), and two
marts (per day, and per day and payment type). Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Exact decimal type used for distances and money: 29 integer digits, 9 decimals.
AMOUNT = T.DecimalType(38, 9)

#: Distance and money columns, in raw order.
AMOUNT_COLUMNS = ("trip_miles", "fare", "tips", "tolls", "extras", "trip_total")

#: Columns a trip source must provide, in raw order.
SOURCE_COLUMNS = (
    "trip_id",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_seconds",
    *AMOUNT_COLUMNS,
    "payment_type",
    "company",
)

RAW = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("trip_start_timestamp", T.TimestampType()),
        T.StructField("trip_end_timestamp", T.TimestampType()),
        T.StructField("trip_seconds", T.LongType()),
        *[T.StructField(c, AMOUNT) for c in AMOUNT_COLUMNS],
        T.StructField("payment_type", T.StringType()),
        T.StructField("company", T.StringType()),
    ]
)

#: Raw as stored: the twelve raw columns plus the partition column.
RAW_STORED = T.StructType([*RAW.fields, T.StructField("trip_date", T.DateType())])

STAGING = T.StructType(
    [
        *RAW.fields[:3],
        T.StructField("trip_date", T.DateType()),
        *RAW.fields[3:],
    ]
)

#: Where a trip begins and ends: columns that a store can be widened by.
AREA_COLUMNS = ("pickup_community_area", "dropoff_community_area")
_AREAS = [T.StructField(c, T.IntegerType()) for c in AREA_COLUMNS]

#: Raw and staging of a store with areas: these come after all other columns but raw's partition column.
WITH_AREAS = {
    "raw": T.StructType([*RAW.fields, *_AREAS, RAW_STORED["trip_date"]]),
    "staging": T.StructType([*STAGING.fields, *_AREAS]),
}

DAILY_MART = T.StructType(
    [
        T.StructField("trip_date", T.DateType()),
        T.StructField("trips_cnt", T.LongType()),
        T.StructField("avg_trip_miles", AMOUNT),
        T.StructField("avg_trip_total", AMOUNT),
        T.StructField("revenue_total", AMOUNT),
    ]
)

PAYMENT_MART = T.StructType(
    [
        T.StructField("trip_date", T.DateType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("trips_cnt", T.LongType()),
        T.StructField("revenue_total", AMOUNT),
    ]
)

AREA_MART = T.StructType(
    [
        T.StructField("trip_date", T.DateType()),
        T.StructField("area", T.StringType()),
        T.StructField("pickups", T.LongType()),
        T.StructField("dropoffs", T.LongType()),
        T.StructField("revenue_total", AMOUNT),
    ]
)

#: The landed text feed: every trip field still text, plus arrival metadata.
FEED = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("taxi_id", T.StringType()),
        *[T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS[1:]],
        T.StructField("received_at", T.TimestampType()),
        T.StructField("batch_name", T.StringType()),
    ]
)

#: Invalid feed lines as kept aside: the line as sent plus why it was refused.
QUARANTINE = T.StructType(
    [*FEED.fields, T.StructField("reason", T.StringType())]
)

#: What merged feed lines said of each trip at each arrival: the smallest and largest version.
FEED_ARRIVALS = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("lo", RAW),
        T.StructField("hi", RAW),
    ]
)

#: The staging row of a trip before its first version from the feed; NULL if there was none.
FEED_ORIGINALS = T.StructType([T.StructField("trip_id", T.StringType()), T.StructField("original", STAGING)])

QUALITY_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("failures", T.LongType()),
    ]
)

#: Stored layout of each layer: schema and the partition column (or None).
LAYERS = {
    "raw": (RAW_STORED, "trip_date"),
    "staging": (STAGING, "trip_date"),
    "daily_mart": (DAILY_MART, "trip_date"),
    "payment_mart": (PAYMENT_MART, "trip_date"),
    "area_mart": (AREA_MART, "trip_date"),
    "quarantine": (QUARANTINE, None),
}
