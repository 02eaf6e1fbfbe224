"""Validation and versioning of the landed text feed.

Feed lines carry every trip field as text. A line is valid when its key is
present, its start reads as an instant and every other field is missing or
reads in its strict layout (see :mod:`tripmart.functions.text`). Valid lines
are typed into raw rows; invalid ones are kept aside with the reason.

The feed repeats lines, re-sends them in later files and sends corrected
versions of trips. :func:`latest_versions` reduces it to one current version
per trip: the latest arrival time at which all of the trip's lines agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from tripmart import schema
from tripmart.functions import dates, text
from tripmart.operators import transforms


_READERS = {
    "trip_start_timestamp": text.instant_from_text,
    "trip_end_timestamp": text.instant_from_text,
    "trip_seconds": text.long_from_text,
    **{c: text.amount_from_text for c in schema.AMOUNT_COLUMNS},
}


def validate(feed: DataFrame) -> DataFrame:
    """Every feed line with its typed raw columns, arrival metadata and ``reason``.

    ``reason`` is NULL for a valid line. Output columns: the twelve raw
    columns, ``received_at``, ``batch_name``, ``reason`` and ``line``, the
    original text fields as a struct (to quarantine lines exactly as sent).

    Built as three narrow projections (trim, read, flag) that refer to the
    previous step's columns by name, so the plan stays small however many
    fields are checked.
    """
    fields = list(_READERS)
    trimmed = feed.select(
        F.struct(*[F.col(c) for c in schema.FEED.names]).alias("line"),
        "trip_id",
        "payment_type",
        "company",
        "received_at",
        "batch_name",
        *[text.blank_to_null(c).alias(f"_text_{c}") for c in fields],
    )
    read = trimmed.select(
        "*", *[_READERS[c](F.col(f"_text_{c}")).alias(c) for c in fields]
    )
    key = F.col("trip_id")
    reason = F.when(key.isNull() | (key == F.lit("")), F.lit("missing trip_id")).when(
        F.col("trip_start_timestamp").isNull(), F.lit("bad trip_start_timestamp")
    )
    for c in fields[1:]:
        reason = reason.when(F.col(f"_text_{c}").isNotNull() & F.col(c).isNull(), F.lit(f"bad {c}"))
    return read.select(*schema.RAW.names, "received_at", "batch_name", reason.alias("reason"), "line")


def valid_rows(feed: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Valid feed lines as raw rows, repeats kept (with arrival columns if asked)."""
    v = validate(feed).where(F.col("reason").isNull())
    extra = ["received_at", "batch_name"] if keep_arrival else []
    return v.select(*schema.RAW.names, *extra)


def quarantined(feed: DataFrame) -> DataFrame:
    """Invalid feed lines, exactly as sent, with the reason they were refused."""
    return validate(feed).where(F.col("reason").isNotNull()).select("line.*", "reason")


def quarantine_summary(feed: DataFrame) -> DataFrame:
    """Per landed file, lines that passed validation and lines quarantined."""
    return (
        validate(feed)
        .groupBy("batch_name")
        .agg(
            F.count_if(F.col("reason").isNull()).cast(T.LongType()).alias("valid_rows"),
            F.count_if(F.col("reason").isNotNull()).cast(T.LongType()).alias("invalid_rows"),
        )
    )


def duplicate_lines(feed: DataFrame) -> DataFrame:
    """Per landed file with repeats: distinct lines and lines repeated word for word.

    Lines are equal when all fields are equal, NULLs included. Copies of a line
    in other files do not count, as their file name and arrival time differ.
    """
    per_line = feed.groupBy(*schema.FEED.names).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_line.groupBy("batch_name")
        .agg(
            F.count(F.lit(1)).cast(T.LongType()).alias("distinct_lines"),
            (F.sum("n") - F.count(F.lit(1))).cast(T.LongType()).alias("repeated_lines"),
        )
        .where(F.col("repeated_lines") > 0)
    )


def arrival_versions(valid: DataFrame) -> DataFrame:
    """Per (trip_id, received_at), the smallest and largest version among its lines.

    ``valid`` holds typed raw rows with ``received_at``. ``lo`` and ``hi`` are
    structs of the twelve values; all lines agree if both are equal.
    """
    version = F.struct(*[F.col(c) for c in schema.RAW.names])
    return valid.groupBy("trip_id", "received_at").agg(F.min(version).alias("lo"), F.max(version).alias("hi"))


def joined_arrivals(arrivals: DataFrame) -> DataFrame:
    """One row for each arrival whose lines came in several parts; repeated parts change nothing."""
    return arrivals.groupBy("trip_id", "received_at").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def agreeing_arrivals(arrivals: DataFrame) -> DataFrame:
    """Arrivals at which all lines of the trip are the same version."""
    return arrivals.where(F.col("lo").eqNullSafe(F.col("hi")))


def current_versions(arrivals: DataFrame) -> DataFrame:
    """Each trip's version at the latest arrival where its lines agree; trips without one are absent.

    Output: the thirteen staging columns plus ``received_at``.
    """
    latest = agreeing_arrivals(arrivals).groupBy("trip_id").agg(
        F.max_by(F.struct(F.col("received_at"), F.col("lo").alias("v")), F.col("received_at")).alias("pick")
    )
    raw_like = latest.select("pick.v.*", F.col("pick.received_at").alias("received_at"))
    return raw_like.select(*transforms.staging_columns(raw_like), "received_at")


def latest_versions(feed: DataFrame) -> DataFrame:
    """One current version per trip: the latest arrival at which its lines agree.

    Repeats and re-sends collapse; an arrival with conflicting versions of a
    trip is skipped. The feed is shuffled once, by ``trip_id``, and both
    aggregations run on that layout. Output as :func:`current_versions`.
    """
    return current_versions(arrival_versions(valid_rows(feed, keep_arrival=True).repartition("trip_id")))


def version_history(staging: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of each trip with the period in which it was current.

    A trip starts with its row in ``staging``, if it has one (``valid_from`` NULL), and
    takes each version of the feed from its arrival on; arrivals whose lines disagree
    are skipped, and so is a version equal to the one before it. ``valid_to`` is the
    next version's ``valid_from`` and NULL for the current version, so the rows without
    it are what merging the feed into ``staging`` gives. Output: trip_id, version_no
    (from 1), valid_from, valid_to and the other staging columns.
    """
    sent = agreeing_arrivals(arrival_versions(valid_rows(feed, keep_arrival=True))).select("received_at", "lo.*")
    versions = sent.select(*transforms.staging_columns(sent), F.col("received_at").alias("valid_from"))
    first = staging.select(*schema.STAGING.names, F.lit(None).cast("timestamp").alias("valid_from"))
    row = F.struct(*schema.STAGING.names)
    order = Window.partitionBy("trip_id").orderBy(F.col("valid_from").asc_nulls_first(), row)
    changed = first.unionByName(versions).withColumn("before", F.lag(row).over(order)).where(F.col("before").isNull() | ~row.eqNullSafe(F.col("before")))
    return changed.select(
        "trip_id", F.row_number().over(order).cast(T.LongType()).alias("version_no"), "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"), *schema.STAGING.names[1:],
    )


def late_rows(feed: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Valid feed lines that arrive after the incremental lookback passed their date.

    ``days_late`` is the UTC arrival date minus the UTC trip date; lines more
    than ``lookback_days`` late wait for a full refresh. Repeats are kept.
    """
    v = valid_rows(feed, keep_arrival=True)
    return (
        v.select(
            "trip_id",
            dates.utc_date("trip_start_timestamp").alias("trip_date"),
            "received_at",
        )
        .withColumn(
            "days_late", F.datediff(dates.utc_date("received_at"), F.col("trip_date")).cast(T.IntegerType())
        )
        .where(F.col("days_late") > lookback_days)
    )
