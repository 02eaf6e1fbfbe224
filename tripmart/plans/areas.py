"""Widening a store by the areas where trips begin and end, old days included."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripmart import schema
from tripmart.functions import casts, dates
from tripmart.operators import transforms
from tripmart.plans import jobs
from tripmart.sources import files, tables
from tripmart.sources.tables import Store


def _areas_by_trip(source: DataFrame, id_column: str) -> DataFrame:
    """Each trip of the source with its areas as one column; of rows that share an id, the smallest pair."""
    missing = [c for c in (id_column, *schema.AREA_COLUMNS) if c not in source.columns]
    if missing:
        raise ValueError(f"source lacks required columns: {', '.join(missing)}")
    areas = F.struct(*[F.col(c).cast("int").alias(c) for c in schema.AREA_COLUMNS])
    rows = source.select(casts.to_text(id_column).alias("trip_id"), areas.alias("found")).where("trip_id is not null")
    return rows.groupBy("trip_id").agg(F.min("found").alias("found"))


def _take_areas(spark: SparkSession, store: Store, layer: str, origin: DataFrame, placed: bool) -> list[dt.date]:
    """Take dates of raw or staging from ``origin``, areas included, where both hold the same trips.

    The dates are compared by :func:`jobs.date_prints`, and only those whose areas differ are rewritten. So no trip
    has to be looked up by its id. ``placed`` is that of :func:`tables.gather`. Returns the dates on which the trips
    differ or some have no id; these stay as they are.
    """
    stored = tables.read_table(spark, store.root, layer)

    def unlike(columns: list[str], days: list[dt.date] | None = None) -> list[dt.date]:
        chosen = F.lit(True) if days is None else F.col("trip_date").isin(days)
        want, have = jobs.concurrently(*[lambda df=df: jobs.date_prints(df.where(chosen), columns=columns) for df in (origin, stored)])
        return sorted(day for day, rows in have.items() if rows != want.get(day) or rows[-1])

    differ = unlike(stored.columns)
    others = unlike([c for c in stored.columns if c not in schema.AREA_COLUMNS], differ) if differ else []
    alike = set(differ) - set(others)
    if alike:
        rows = origin.where(F.col("trip_date").isin(sorted(alike))).select(*stored.columns)
        jobs.replace_dates(spark, store, *((None, rows) if placed else (rows, None)), alike, layer)
    return others


def _has_repeats(rows: DataFrame) -> bool:
    """Whether a trip id may occur twice. Only hashes are shuffled, so in rare cases it says so of different ids."""
    hashes = rows.where("trip_id is not null").select(F.xxhash64("trip_id").alias("h"))
    return not hashes.groupBy("h").count().where("count > 1").isEmpty()


def fill_areas(
    spark: SparkSession, source: DataFrame, store: Store, layer: str, id_column: str = "trip_id", among: Iterable[dt.date] | None = None
) -> None:
    """Give the trips of raw or staging (on the dates ``among``, if given) the areas that the source has for them.

    Only dates with a trip whose areas differ are rewritten; they are found by
    reading ids and areas alone. Trips that the source lacks, or without an id,
    keep what they have.
    """
    stored, known = tables.read_table(spark, store.root, layer), _areas_by_trip(source, id_column)
    if among is not None:
        stored = stored.where(F.col("trip_date").isin(sorted(among)))
    differs = [~F.col(c).eqNullSafe(F.col(f"found.{c}")) for c in schema.AREA_COLUMNS]
    narrow = stored.select("trip_id", "trip_date", *schema.AREA_COLUMNS).join(known, "trip_id")
    days = {r.trip_date for r in narrow.where(differs[0] | differs[1]).select("trip_date").distinct().collect()}
    if not days:
        return
    filled = {c: F.when(F.col("found").isNull(), F.col(c)).otherwise(F.col(f"found.{c}")).alias(c) for c in schema.AREA_COLUMNS}
    joined = stored.where(F.col("trip_date").isin(sorted(days))).join(known, "trip_id", "left")
    jobs.replace_dates(spark, store, joined.select(*[filled.get(c, F.col(c)) for c in stored.columns]), None, days, layer)


def add_areas(spark: SparkSession, source: DataFrame, store: Store, id_column: str = "trip_id") -> DataFrame:
    """Add both area columns to raw and staging, fill them for all stored days, and build the area mart.

    From then on every job that loads trips into this store fills them too, needs
    them in its source, and keeps the area mart current. All other columns, the
    other marts and the lake stay as they are. A repeated run only fills what is
    missing, so it also finishes a stopped one. Returns the area mart.

    Raw takes the dates that it holds as the source does straight from there, and staging those that it holds as raw
    does from raw. Only on other dates, or if the source repeats an id, are trips looked up by their id.
    """
    jobs.finish_open_swap(spark, store)
    _areas_by_trip(source, id_column)  # a source without areas fails before the store changes
    files.write_note(spark, store.areas, ", ".join(schema.AREA_COLUMNS))
    rows = transforms.to_raw(transforms.with_start_time(source), id_column, schema.AREA_COLUMNS)
    rows = rows.withColumn("trip_date", dates.utc_date("trip_start_timestamp"))
    left = None if _has_repeats(rows) else _take_areas(spark, store, "raw", rows, False)
    if left != []:
        fill_areas(spark, source, store, "raw", id_column, left)
    left = _take_areas(spark, store, "staging", jobs.staging_from_raw(tables.read_raw(spark, store)), files.well_filled(spark, store.raw))
    if left:
        fill_areas(spark, source, store, "staging", id_column, left)
    jobs.rebuild_marts_for(spark, store, set())
    return tables.read_table(spark, store.root, "area_mart")
