"""Jobs that bring a store back in line: dates that fell behind, lost tables, and trips delivered late.

Each can be repeated, also after a stop; a repeated run finds nothing left to do.
Only dates and counts by date reach the driver.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripmart import schema
from tripmart.functions import dates
from tripmart.operators import transforms
from tripmart.plans import areas, jobs
from tripmart.sources import files, tables
from tripmart.sources.tables import Store


def _per_date(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("trip_date").agg(F.count(F.lit(1)).alias(name))


def _dated(spark: SparkSession, found: dict[dt.date, int], name: str) -> DataFrame:
    return spark.createDataFrame(sorted(found.items()), f"trip_date date, {name} bigint")


def repair_stale_dates(spark: SparkSession, store: Store) -> DataFrame:
    """Find dates where staging lacks rows that raw holds, and rebuild only these, then their part of both marts.

    Both sides are first compared by a count and a hash for each date, in one scan of
    each; only dates that differ are compared row by row. Corrections from the feed
    count as staging should hold them. Returns, for each repaired date, missing_rows
    (before), staging_rows and trips_cnt of the daily mart (both afterwards).
    """
    jobs.finish_open_swap(spark, store)
    staging = tables.read_table(spark, store.root, "staging")
    want, have = jobs.concurrently(
        lambda: jobs.date_prints(jobs.expected_staging(spark, store)), lambda: jobs.date_prints(staging)
    )
    unlike = sorted(day for day, rows in want.items() if rows != have.get(day))
    lacking: dict[dt.date, int] = {}
    if unlike:
        # two independent hashes stand for a row, so that only they are shuffled
        row = ["trip_date", jobs.row_hash(staging.columns).alias("h"), F.hash(*staging.columns).alias("i")]
        missing = jobs.expected_staging(spark, store, unlike).select(*row).exceptAll(staging.where(F.col("trip_date").isin(unlike)).select(*row))
        lacking = {r.trip_date: r.missing_rows for r in _per_date(missing, "missing_rows").collect()}
    if lacking:
        jobs.replace_dates(spark, store, *jobs.expected_parts(spark, store, lacking), set(lacking))
    jobs.rebuild_marts_for(spark, store, set(lacking))
    repaired = F.col("trip_date").isin(sorted(lacking))
    after = _per_date(tables.read_table(spark, store.root, "staging").where(repaired), "staging_rows")
    daily = tables.read_table(spark, store.root, "daily_mart").select("trip_date", "trips_cnt")
    return _dated(spark, lacking, "missing_rows").join(after, "trip_date").join(daily, "trip_date")


def restore_from_lake(spark: SparkSession, source: DataFrame, store: Store, id_column: str = "trip_id") -> DataFrame:
    """Restore raw from the lake's daily snapshots, then rebuild staging and both marts.

    Start dates of the source that have no complete lake folder are loaded from the
    source and exported. The lake has no areas, so a store with areas takes them from
    the source again. Returns, for each date in raw, restored_from (``lake`` or
    ``source``), raw_rows, staging_rows, and trips_cnt and revenue_total of the daily
    mart. If a check of staging fails, the marts aren't built and these two are NULL.
    """
    held = tables.lake_days(spark, store.lake)
    starts = transforms.with_start_time(source).select(dates.utc_date("trip_start_timestamp").alias("day")).distinct()
    absent = sorted({r.day for r in starts.collect()} - set(held))
    jobs.finish_open_swap(spark, store)
    tables.create_raw_table(spark, store.raw)
    snapshots = tables.read_lake(spark, store.lake).where(F.col("date").isin(held)).withColumnRenamed("date", "trip_date")
    tables.replace_partitions(snapshots.select(*schema.RAW_STORED.names), store.raw, schema.RAW_STORED, held)
    if absent:
        jobs.reload_raw_days(spark, source, store, absent, id_column)
        jobs.export_days(spark, store, absent)
    if tables.area_columns(spark, store):
        areas.fill_areas(spark, source, store, "raw", id_column)
    jobs.full_refresh(spark, store)
    jobs.check_store(spark, store)
    raw = _per_date(tables.read_raw(spark, store), "raw_rows")
    staging = _per_date(tables.read_table(spark, store.root, "staging"), "staging_rows")
    daily = tables.read_table(spark, store.root, "daily_mart").select("trip_date", "trips_cnt", "revenue_total")
    origin = F.when(F.col("trip_date").isin(absent), "source").otherwise("lake")
    counts = raw.join(staging, "trip_date", "left").join(daily, "trip_date", "left")
    return counts.select("trip_date", origin.alias("restored_from"), "raw_rows", "staging_rows", "trips_cnt", "revenue_total")


def _may_share_trips(rows: DataFrame, held: DataFrame) -> bool:
    """Whether some ids of ``rows`` (or none at all, on both sides) may be in ``held``. Only their hashes are shuffled, which different ids seldom share."""
    ours, theirs = [df.select(F.xxhash64("trip_id").alias("h")) for df in (rows, held)]
    return not ours.join(theirs, "h", "left_semi").isEmpty()


def load_delivered(
    spark: SparkSession, source: DataFrame, store: Store, since: dt.datetime | None, until: dt.datetime | None, id_column: str = "trip_id"
) -> DataFrame:
    """Load the trips delivered from ``since`` until before ``until``, whatever day they start on.

    Trips that raw holds already (those without an id are compared in full) are left
    out, so a repeated run adds nothing. Every date that gains trips has its lake folder
    rewritten, its staging rows rebuilt and checked, and its part of both marts
    replaced. These dates are noted before raw changes, so a run after a stop finishes
    them. Trips without a start time are left out. Returns, for each of these dates,
    new_trips, and trips_cnt and revenue_total as the daily mart has them after this run.
    """
    delivered = F.col("delivered_at")
    for bound, inside in ((since, delivered.__ge__), (until, delivered.__lt__)):
        source = source if bound is None else source.where(inside(F.lit(bound)))
    jobs.finish_open_swap(spark, store)
    rows = transforms.to_raw(transforms.with_start_time(source), id_column, tables.area_columns(spark, store))
    rows = rows.withColumn("trip_date", dates.utc_date("trip_start_timestamp"))
    rows, path = jobs.stage(tables.gather(rows, None), store, "delivered", "trip_date")
    scratch = [path]
    days = sorted(r.trip_date for r in rows.select("trip_date").distinct().collect())
    held = tables.read_raw(spark, store).where(F.col("trip_date").isin(days))
    fresh = rows
    if _may_share_trips(rows, held):
        fresh = rows.join(held.select("trip_id"), "trip_id", "left_anti").where("trip_id is not null")
        fresh = fresh.select(*rows.columns).unionByName(rows.where("trip_id is null").exceptAll(held.where("trip_id is null")))
        fresh, path = jobs.stage(tables.gather(fresh, None), store, "delivered-new", "trip_date")
        scratch.append(path)
    gained = {r.trip_date: r.new_trips for r in _per_date(fresh, "new_trips").collect()}

    unfinished = {dates.parse_day(d) for d in json.loads(files.read_note(spark, store.late_days) or "[]")}
    touched = sorted(unfinished | set(gained))
    files.write_note(spark, store.late_days, json.dumps([d.isoformat() for d in touched]))
    tables.create_raw_table(spark, store.raw)
    if gained:
        tables.write_table(fresh, store.raw, "trip_date", mode="append", placed=True)
    for path in scratch:
        files.delete_own(spark, path)
    if touched:
        jobs.export_days(spark, store, touched)
        jobs.finish_open_swap(spark, store)
        jobs.replace_dates(spark, store, *jobs.expected_parts(spark, store, touched), set(touched))
    report = jobs.check_store(spark, store, days=touched)
    failed = report.where("failures > 0").collect()
    if failed:
        raise RuntimeError(f"checks failed after loading late deliveries: {failed}")
    files.write_note(spark, store.late_days, "")
    daily = tables.read_table(spark, store.root, "daily_mart").where(F.col("trip_date").isin(touched))
    after = {r.trip_date: (r.trips_cnt, r.revenue_total) for r in daily.collect()}
    # the marts change with the next run, so the figures are taken now: one row for each date
    counts = [(day, gained.get(day, 0), *after.get(day, (0, None))) for day in touched]
    return spark.createDataFrame(counts, "trip_date date, new_trips bigint, trips_cnt bigint, revenue_total decimal(38,9)")
