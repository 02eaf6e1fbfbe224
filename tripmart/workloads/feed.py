"""Jobs over the landed text feed: validation, quarantine, duplicate lines,
current trip versions and their merge into staging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripmart import schema
from tripmart.operators import feed as feed_ops
from tripmart.operators import reports, transforms, upsert
from tripmart.plans import jobs
from tripmart.sources import tables
from tripmart.workloads.common import STAGING_CTE, new_store, staging, trips


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed, read with its declared schema."""
    return spark.read.schema(schema.FEED).parquet(f"{data_dir.rstrip('/')}/trip_feed.parquet")


def ingest_text_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed into an empty store; raw read back (valid lines, repeats kept)."""
    store = new_store(spark, "feed-ingest")
    jobs.ingest_feed(spark, feed(spark, data_dir), store)
    raw = tables.read_table(spark, store.root, "raw").select(*schema.RAW.names)
    quarantined = tables.read_table(spark, store.root, "quarantine").count()
    total = feed(spark, data_dir).count()
    if raw.count() + quarantined != total:
        raise AssertionError("valid plus quarantined lines must equal the feed's lines")
    return raw


def feed_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, valid and quarantined lines."""
    return feed_ops.quarantine_summary(feed(spark, data_dir))


def feed_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file with repeats, distinct and repeated lines."""
    return feed_ops.duplicate_lines(feed(spark, data_dir))


def feed_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current version per trip, as a staging row plus its arrival time."""
    return feed_ops.latest_versions(feed(spark, data_dir))


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each trip, from the source and the feed, with its period."""
    return feed_ops.version_history(staging(spark, data_dir), feed(spark, data_dir))


def rebuild_with_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill two days and rebuild staging in full after a feed merge; per date, trips, those from the feed, and revenue."""
    store, source = new_store(spark, "rebuild"), trips(spark, data_dir)
    jobs.load_all(spark, source, store)
    jobs.full_refresh(spark, store)
    jobs.merge_feed(spark, feed(spark, data_dir), store)
    failed = jobs.backfill(spark, source, store, [dt.date(2023, 11, 3), dt.date(2023, 11, 4)]).where("failures > 0").collect()
    if failed:
        raise AssertionError(f"checks failed after the rebuild: {failed}")
    return jobs.with_arrivals(spark, store).groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("trips_cnt"), F.count("received_at").alias("feed_trips"), F.sum("trip_total").cast(schema.AMOUNT).alias("revenue_total")
    )


def _staged_store(spark: SparkSession, data_dir: str, purpose: str):
    store = new_store(spark, purpose)
    jobs.write_staging(transforms.staging_of_source(trips(spark, data_dir)), store)
    return store


def merge_feed_into_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging of the trip source after merging the feed's current versions."""
    store = _staged_store(spark, data_dir, "feed-merge")
    jobs.merge_feed(spark, feed(spark, data_dir), store)
    return tables.read_table(spark, store.root, "staging")


def mart_change_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips and revenue before and after merging the feed."""
    store = _staged_store(spark, data_dir, "feed-change")
    before, _ = jobs.build_marts(spark, store)
    # The marts are rewritten below, so the earlier daily mart is kept aside first.
    before_rows, _ = jobs.stage(before, store, "daily-before")
    jobs.merge_feed(spark, feed(spark, data_dir), store)
    after, _ = jobs.build_marts(spark, store)
    return reports.compare_daily(before_rows, after)


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging after merging the valid feed lines that arrived on 2023-12-01 (repeats kept).

    A batch that repeats keys which staging holds fails as a whole, before anything
    is written. It is then merged without these keys, whose trips stay as they are.
    """
    store = _staged_store(spark, data_dir, "upsert")
    day = dt.date(2023, 12, 1)
    lines = feed_ops.valid_rows(feed(spark, data_dir), keep_arrival=True)
    batch = transforms.to_staging(transforms.on_day(lines, day, column="received_at"))
    try:
        jobs.merge_into_staging(spark, store, batch)
    except upsert.AmbiguousMergeError:
        conflicts = upsert.ambiguous_keys(tables.read_table(spark, store.root, "staging"), batch, "trip_id")
        jobs.merge_into_staging(spark, store, batch.join(conflicts, "trip_id", "left_anti"))
    return tables.read_table(spark, store.root, "staging")


def merge_conflict_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed keys that would make a staging merge ambiguous."""
    target = transforms.with_start_time(trips(spark, data_dir)).select("trip_id")
    batch = feed_ops.valid_rows(feed(spark, data_dir))
    return upsert.ambiguous_keys(target, batch, "trip_id")


def stream_late_arrivals_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed lines more than seven days late for their trip date."""
    return feed_ops.late_rows(feed(spark, data_dir), 7)


# DuckDB text for the feed's validation rules, as an independent statement of them.
_INSTANT = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?"


def _ts_ok(c: str) -> str:
    t = f"nullif(trim({c}), '')"
    return f"({t} IS NULL OR (regexp_full_match({t}, '{_INSTANT}') AND TRY_CAST({t} AS TIMESTAMPTZ) IS NOT NULL))"


def _num_ok(c: str, pattern: str, typ: str) -> str:
    t = f"nullif(trim({c}), '')"
    return f"({t} IS NULL OR (regexp_full_match({t}, '{pattern}') AND TRY_CAST({t} AS {typ}) IS NOT NULL))"


def _ts(c: str) -> str:
    return f"TRY_CAST(nullif(trim({c}), '') AS TIMESTAMPTZ)"


def _amt(c: str) -> str:
    return f"TRY_CAST(nullif(trim({c}), '') AS DECIMAL(38,9))"


FEED_VALID_CTE = f"""
fv AS (
  SELECT trip_id, {_ts('trip_start_timestamp')} AS trip_start_timestamp, {_ts('trip_end_timestamp')} AS trip_end_timestamp,
         TRY_CAST(nullif(trim(trip_seconds), '') AS BIGINT) AS trip_seconds,
         {', '.join(f"{_amt(c)} AS {c}" for c in schema.AMOUNT_COLUMNS)},
         payment_type, company, received_at, batch_name,
         (trip_id IS NOT NULL AND trip_id <> ''
          AND nullif(trim(trip_start_timestamp), '') IS NOT NULL AND {_ts_ok('trip_start_timestamp')}
          AND {_ts_ok('trip_end_timestamp')}
          AND {_num_ok('trip_seconds', r'[+-]?\d+', 'BIGINT')}
          AND {' AND '.join(_num_ok(c, r'[+-]?\d+(\.\d+)?', 'DECIMAL(38,9)') for c in schema.AMOUNT_COLUMNS)}) AS ok
  FROM trip_feed
)"""

INGEST_TEXT_FEED_SQL = f"""WITH {FEED_VALID_CTE}
SELECT trip_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, fare, tips, tolls, extras,
       trip_total, payment_type, company FROM fv WHERE ok"""

FEED_QUARANTINE_SUMMARY_SQL = f"""WITH {FEED_VALID_CTE}
SELECT batch_name, count(*) FILTER (WHERE ok) AS valid_rows, count(*) FILTER (WHERE NOT ok) AS invalid_rows
FROM fv GROUP BY batch_name"""

FEED_DUPLICATE_LINES_SQL = """
WITH l AS (SELECT batch_name, count(*) AS n FROM trip_feed GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT batch_name, count(*) AS distinct_lines, CAST(sum(n) - count(*) AS BIGINT) AS repeated_lines
FROM l GROUP BY batch_name HAVING sum(n) > count(*)
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(schema.FEED.names))

MERGE_CONFLICT_KEYS_SQL = f"""WITH {FEED_VALID_CTE}
SELECT b.trip_id, b.batch_rows, t.target_rows FROM
 (SELECT trip_id, count(*) AS batch_rows FROM fv WHERE ok GROUP BY trip_id HAVING count(*) > 1) b
 JOIN (SELECT trip_id, count(*) AS target_rows FROM taxi_trips WHERE trip_start_timestamp IS NOT NULL GROUP BY trip_id) t
 USING (trip_id)"""

VERSIONS_CTE = f"""{FEED_VALID_CTE},
g AS (
  SELECT trip_id, received_at,
         count(DISTINCT (trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, fare, tips, tolls, extras,
                         trip_total, payment_type, company)) AS versions,
         any_value((trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, fare, tips, tolls, extras,
                    trip_total, payment_type, company)) AS v
  FROM fv WHERE ok GROUP BY trip_id, received_at
),
latest AS (
  SELECT trip_id, arg_max(v, received_at) AS v, max(received_at) AS received_at FROM g WHERE versions = 1 GROUP BY trip_id
),
lv AS (
  SELECT trip_id, v[1] AS trip_start_timestamp, v[2] AS trip_end_timestamp,
         CAST(timezone('UTC', v[1]) AS DATE) AS trip_date, v[3] AS trip_seconds, v[4] AS trip_miles, v[5] AS fare,
         v[6] AS tips, v[7] AS tolls, v[8] AS extras, v[9] AS trip_total,
         coalesce(nullif(v[10], ''), 'Unknown') AS payment_type, coalesce(nullif(v[11], ''), 'Unknown') AS company,
         received_at
  FROM latest
)"""

FEED_LATEST_VERSIONS_SQL = f"WITH {VERSIONS_CTE} SELECT * FROM lv"

MERGE_FEED_INTO_STAGING_SQL = f"""WITH {STAGING_CTE}, {VERSIONS_CTE}
SELECT * FROM s WHERE trip_id NOT IN (SELECT trip_id FROM lv)
UNION ALL
SELECT trip_id, trip_start_timestamp, trip_end_timestamp, trip_date, trip_seconds, trip_miles, fare, tips, tolls,
       extras, trip_total, payment_type, company FROM lv"""

TRIP_VERSION_HISTORY_SQL = f"""WITH {STAGING_CTE}, {VERSIONS_CTE},
a AS (
  SELECT *, CAST(NULL AS TIMESTAMPTZ) AS valid_from FROM s
  UNION ALL
  SELECT trip_id, v[1], v[2], CAST(timezone('UTC', v[1]) AS DATE), v[3], v[4], v[5], v[6], v[7], v[8], v[9],
         coalesce(nullif(v[10], ''), 'Unknown'), coalesce(nullif(v[11], ''), 'Unknown'), received_at
  FROM g WHERE versions = 1
),
r AS (
  SELECT *, row(trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, fare, tips, tolls, extras, trip_total, payment_type, company) AS held,
         row_number() OVER w AS n, lag(held) OVER w AS earlier
  FROM a WINDOW w AS (PARTITION BY trip_id ORDER BY valid_from NULLS FIRST)
)
SELECT trip_id, row_number() OVER w AS version_no, valid_from, lead(valid_from) OVER w AS valid_to, trip_start_timestamp, trip_end_timestamp,
       trip_date, trip_seconds, trip_miles, fare, tips, tolls, extras, trip_total, payment_type, company
FROM r WHERE n = 1 OR held IS DISTINCT FROM earlier WINDOW w AS (PARTITION BY trip_id ORDER BY valid_from NULLS FIRST)"""

REBUILD_WITH_CORRECTIONS_SQL = f"""WITH {STAGING_CTE}, {VERSIONS_CTE},
m AS (
  SELECT trip_date, trip_total, 0 AS sent FROM s WHERE trip_id NOT IN (SELECT trip_id FROM lv)
  UNION ALL SELECT trip_date, trip_total, 1 FROM lv
)
SELECT trip_date, count(*) AS trips_cnt, CAST(sum(sent) AS BIGINT) AS feed_trips, CAST(sum(trip_total) AS DECIMAL(38,9)) AS revenue_total
FROM m GROUP BY trip_date"""

STREAM_LATE_ARRIVALS_SQL = f"""WITH {FEED_VALID_CTE}
SELECT trip_id, CAST(timezone('UTC', trip_start_timestamp) AS DATE) AS trip_date, received_at,
       CAST(CAST(timezone('UTC', received_at) AS DATE) - CAST(timezone('UTC', trip_start_timestamp) AS DATE) AS INTEGER) AS days_late
FROM fv WHERE ok
  AND CAST(timezone('UTC', received_at) AS DATE) - CAST(timezone('UTC', trip_start_timestamp) AS DATE) > 7"""



def _daily_over(table: str) -> str:
    from tripmart.workloads.common import exact_mean_sql

    return (
        f"SELECT trip_date, count(*) AS trips_cnt, "
        f"CAST({exact_mean_sql('trip_miles')} AS DECIMAL(38,9)) AS avg_trip_miles, "
        f"CAST({exact_mean_sql('trip_total')} AS DECIMAL(38,9)) AS avg_trip_total, "
        f"CAST(sum(trip_total) AS DECIMAL(38,9)) AS revenue_total FROM {table} GROUP BY trip_date"
    )


STREAM_DAILY_COUNTS_SQL = f"WITH {VERSIONS_CTE} {_daily_over('lv')}"

STREAM_PAYMENT_COUNTS_SQL = (
    f"WITH {VERSIONS_CTE} SELECT trip_date, payment_type, count(*) AS trips_cnt, "
    "CAST(sum(trip_total) AS DECIMAL(38,9)) AS revenue_total FROM lv GROUP BY trip_date, payment_type"
)

MART_CHANGE_AFTER_MERGE_SQL = f"""WITH {STAGING_CTE}, {VERSIONS_CTE},
m AS (
  SELECT trip_id, trip_date, trip_miles, trip_total FROM s WHERE trip_id NOT IN (SELECT trip_id FROM lv)
  UNION ALL SELECT trip_id, trip_date, trip_miles, trip_total FROM lv
),
b AS ({_daily_over('s')}),
a AS ({_daily_over('m')})
SELECT coalesce(b.trip_date, a.trip_date) AS trip_date, coalesce(b.trips_cnt, 0) AS trips_before,
       coalesce(a.trips_cnt, 0) AS trips_after, b.revenue_total AS revenue_before, a.revenue_total AS revenue_after
FROM b FULL OUTER JOIN a ON a.trip_date = b.trip_date"""
