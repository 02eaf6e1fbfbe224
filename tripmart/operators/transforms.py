"""Projections and filters that shape source trips into raw and staging rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tripmart import schema
from tripmart.functions import casts, dates


def select_source(source: DataFrame, id_column: str = "trip_id", areas: Sequence[str] = ()) -> DataFrame:
    """The twelve trip columns of a source and its ``areas``, in order, with their own types.

    ``id_column`` stands in the place of ``trip_id``, which the source may then
    lack. Extra columns are ignored; a missing column raises an error naming it.
    """
    columns = [id_column, *schema.SOURCE_COLUMNS[1:], *areas]
    missing = [c for c in columns if c not in source.columns]
    if missing:
        raise ValueError(f"source lacks required columns: {', '.join(missing)}")
    return source.select(*columns)


def raw_columns(source: DataFrame, id_column: str = "trip_id") -> list[Column]:
    """Column expressions that type a source into the twelve raw columns.

    ``id_column`` names the source column that fills ``trip_id``; the
    scheduled job historically used the vehicle id ``taxi_id`` there.
    """
    needed = [id_column, *schema.SOURCE_COLUMNS[1:]]
    missing = [c for c in needed if c not in source.columns]
    if missing:
        raise ValueError(f"source lacks required columns: {', '.join(missing)}")
    types = {f.name: f.dataType for f in source.schema.fields}
    return [
        casts.to_text(id_column).alias("trip_id"),
        casts.to_timestamp_text("trip_start_timestamp").alias("trip_start_timestamp"),
        casts.to_timestamp_text("trip_end_timestamp").alias("trip_end_timestamp"),
        casts.to_long_rounded("trip_seconds", types["trip_seconds"]).alias("trip_seconds"),
        *[casts.to_amount(c, c, types[c]).alias(c) for c in schema.AMOUNT_COLUMNS],
        casts.to_text("payment_type").alias("payment_type"),
        casts.to_text("company").alias("company"),
    ]


def to_raw(source: DataFrame, id_column: str = "trip_id", areas: Sequence[str] = ()) -> DataFrame:
    """Type a source into the raw schema, followed by the columns named in ``areas``. Rows are neither filtered nor deduplicated."""
    return source.select(*raw_columns(source, id_column), *[F.col(c).cast("int").alias(c) for c in areas])


def on_day(df: DataFrame, day: dt.date | str, column: str = "trip_start_timestamp") -> DataFrame:
    """Trips whose start falls on the UTC day ``day``.

    Expressed as a half-open timestamp range so the bounds reach the Parquet
    scan as pushed filters. A NULL start never matches; the end plays no part.
    """
    day = dates.parse_day(day)
    lo = dates.utc_day_start(day)
    hi = dates.utc_day_start(day + dt.timedelta(days=1))
    return df.where((F.col(column) >= lo) & (F.col(column) < hi))


def on_days(df: DataFrame, days: list[dt.date], column: str = "trip_start_timestamp") -> DataFrame:
    """Trips starting on any of the given UTC days, in one scan."""
    if not days:
        return df.where(F.lit(False))
    cond = None
    for day in sorted(set(days)):
        lo = dates.utc_day_start(day)
        hi = dates.utc_day_start(day + dt.timedelta(days=1))
        term = (F.col(column) >= lo) & (F.col(column) < hi)
        cond = term if cond is None else cond | term
    return df.where(cond)


def with_start_time(df: DataFrame) -> DataFrame:
    """Drop trips with no start time, the only validity filter before staging.

    Zero and negative amounts, zero durations and ends before starts stay.
    """
    return df.where(F.col("trip_start_timestamp").isNotNull())


def staging_columns(df: DataFrame) -> list[Column]:
    """Column expressions that re-type raw rows into the thirteen staging columns."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [
        casts.to_text("trip_id").alias("trip_id"),
        casts.to_timestamp_text("trip_start_timestamp").alias("trip_start_timestamp"),
        casts.to_timestamp_text("trip_end_timestamp").alias("trip_end_timestamp"),
        dates.utc_date(casts.to_timestamp_text("trip_start_timestamp")).alias("trip_date"),
        casts.to_long_rounded("trip_seconds", types.get("trip_seconds")).alias("trip_seconds"),
        *[casts.to_amount(c, c, types.get(c)).alias(c) for c in schema.AMOUNT_COLUMNS],
        casts.default_category("payment_type").alias("payment_type"),
        casts.default_category("company").alias("company"),
    ]


def to_staging(df: DataFrame) -> DataFrame:
    """Re-type raw rows as staging rows: add ``trip_date`` (fourth) and default
    the two categories to ``'Unknown'``. Does not filter."""
    return df.select(*staging_columns(df))


def staging_of_source(source: DataFrame, id_column: str = "trip_id") -> DataFrame:
    """Staging rows straight from a source: type, drop NULL starts, re-type."""
    return to_staging(with_start_time(to_raw(source, id_column)))


def within_lookback(df: DataFrame, as_of: dt.date | str, days: int = 7, column: str = "trip_date") -> DataFrame:
    """Rows dated on or after ``as_of`` minus ``days``. There is no upper bound."""
    start = dates.parse_day(as_of) - dt.timedelta(days=days)
    return df.where(F.col(column) >= F.lit(start))


def between_dates(df: DataFrame, start: dt.date | str | None, end: dt.date | str | None, column: str = "trip_date") -> DataFrame:
    """Rows dated from ``start`` to ``end``, both included. A reversed range
    or a missing bound gives no rows."""
    if start is None or end is None:
        return df.where(F.lit(False))
    s, e = dates.parse_day(start), dates.parse_day(end)
    return df.where(F.col(column).between(F.lit(s), F.lit(e)))


def starting_between(df: DataFrame, start: dt.date | str, end: dt.date | str | None = None, column: str = "trip_start_timestamp") -> DataFrame:
    """Trips that start on the UTC days from ``start`` to ``end``, both included; without ``end``, all later ones too.

    Like :func:`on_day`, the bounds are instants, so they reach the Parquet scan.
    """
    df = df.where(F.col(column) >= dates.utc_day_start(dates.parse_day(start)))
    return df if end is None else df.where(F.col(column) < dates.utc_day_start(dates.parse_day(end) + dt.timedelta(days=1)))


def coerce_dates(df: DataFrame, column: str) -> DataFrame:
    """Coerce a date column from text and drop rows where that fails."""
    return df.withColumn(column, dates.lenient_date(column)).where(F.col(column).isNotNull())
