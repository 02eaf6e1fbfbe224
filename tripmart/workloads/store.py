"""Jobs that write a store and read it back: raw ingest, lake export,
layered writes, staging refresh, marts, checks, daily runs and backfills.

Each creates a fresh store under the session's shared work folder, runs the
job as it would run in production, and returns what it left behind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tripmart import schema
from tripmart.operators import marts, transforms
from tripmart.operators.upsert import AmbiguousMergeError
from tripmart.plans import areas, jobs, repair
from tripmart.sources import tables
from tripmart.workloads.common import load, new_store, trips, with_marts

RUN_DATE = dt.date(2023, 11, 15)
SPAN = (dt.date(2023, 11, 1), dt.date(2023, 12, 31))


def _days(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def create_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create raw, load 2023-11-15 (replace), create raw again, read raw back."""
    store = new_store(spark, "create-raw")
    jobs.create_raw_table(spark, store)
    empty = tables.read_table(spark, store.root, "raw").count()
    if empty != 0:
        raise AssertionError("a new raw table must be empty")
    jobs.ingest_day(spark, trips(spark, data_dir), store, RUN_DATE, mode="replace")
    jobs.create_raw_table(spark, store)
    return tables.read_table(spark, store.root, "raw").select(*schema.RAW.names)


_DAY_SQL = (
    "SELECT trip_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, "
    "CAST(trip_miles AS DECIMAL(38,9)) AS trip_miles, CAST(fare AS DECIMAL(38,9)) AS fare, "
    "CAST(tips AS DECIMAL(38,9)) AS tips, CAST(tolls AS DECIMAL(38,9)) AS tolls, "
    "CAST(extras AS DECIMAL(38,9)) AS extras, CAST(trip_total AS DECIMAL(38,9)) AS trip_total, "
    "payment_type, company FROM taxi_trips "
    "WHERE CAST(timezone('UTC', trip_start_timestamp) AS DATE) = DATE '{day}'"
)
CREATE_RAW_TABLE_SQL = _DAY_SQL.format(day="2023-11-15")


def ingest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append 2023-11-15 twice to an empty raw table: every row of the day twice."""
    store = new_store(spark, "ingest")
    source = trips(spark, data_dir)
    for _ in range(2):
        jobs.ingest_day(spark, source, store, RUN_DATE, mode="append")
    return tables.read_partition(spark, store.raw, RUN_DATE)


INGEST_DAY_SQL = f"{CREATE_RAW_TABLE_SQL} UNION ALL {CREATE_RAW_TABLE_SQL}"


def repeated_ingest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of 2023-11-15 after ingests in modes append, append, replace, append."""
    store = new_store(spark, "repeat-ingest")
    source = trips(spark, data_dir)
    steps = []
    for step, mode in enumerate(["append", "append", "replace", "append"], start=1):
        jobs.ingest_day(spark, source, store, RUN_DATE, mode=mode)
        steps.append((step, mode, tables.read_partition(spark, store.raw, RUN_DATE).count()))
    return spark.createDataFrame(steps, "step int, mode string, raw_rows bigint")


REPEATED_INGEST_DAY_SQL = """
WITH n AS (SELECT count(*) AS n FROM taxi_trips WHERE CAST(timezone('UTC', trip_start_timestamp) AS DATE) = DATE '2023-11-15')
SELECT 1 AS step, 'append' AS mode, n AS raw_rows FROM n UNION ALL SELECT 2, 'append', 2 * n FROM n
UNION ALL SELECT 3, 'replace', n FROM n UNION ALL SELECT 4, 'append', 2 * n FROM n
"""


def export_lake_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw's 2023-11-15 to the lake twice and read the folder back."""
    store = new_store(spark, "export")
    jobs.ingest_day(spark, trips(spark, data_dir), store, RUN_DATE, mode="replace")
    jobs.export_day(spark, store, RUN_DATE)
    jobs.export_day(spark, store, RUN_DATE)
    return tables.read_lake_day(spark, store.lake, RUN_DATE)


EXPORT_LAKE_PARTITION_SQL = CREATE_RAW_TABLE_SQL


def _loaded_store(spark: SparkSession, data_dir: str, purpose: str):
    store = new_store(spark, purpose)
    jobs.load_all(spark, trips(spark, data_dir), store)
    return store


def partition_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One day (2023-12-24) of a raw table holding every trip."""
    store = _loaded_store(spark, data_dir, "partition-scan")
    return tables.read_partition(spark, store.raw, dt.date(2023, 12, 24))


PARTITION_SCAN_SQL = _DAY_SQL.format(day="2023-12-24")


def raw_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in a raw table loaded with every day of the span."""
    store = _loaded_store(spark, data_dir, "raw-count")
    return tables.read_table(spark, store.root, "raw").agg(F.count(F.lit(1)).alias("rows_cnt"))


RAW_ROW_COUNT_SQL = "SELECT count(*) AS rows_cnt FROM taxi_trips WHERE trip_start_timestamp IS NOT NULL"


def raw_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last UTC start date found in raw."""
    from tripmart.functions import dates

    store = _loaded_store(spark, data_dir, "raw-range")
    d = dates.utc_date("trip_start_timestamp")
    return tables.read_table(spark, store.root, "raw").agg(F.min(d).alias("min_date"), F.max(d).alias("max_date"))


RAW_DATE_RANGE_SQL = (
    "SELECT min(CAST(timezone('UTC', trip_start_timestamp) AS DATE)) AS min_date, "
    "max(CAST(timezone('UTC', trip_start_timestamp) AS DATE)) AS max_date FROM taxi_trips"
)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging from a raw table holding every day, then the marts; read staging back."""
    store = _loaded_store(spark, data_dir, "full-refresh")
    jobs.refresh_staging(spark, store, full=True)
    jobs.build_marts(spark, store)
    return tables.read_table(spark, store.root, "staging")


STAGING_SQL = with_marts("SELECT * FROM s")
FULL_REFRESH_SQL = STAGING_SQL


def layer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging written by a full refresh, read back by layer name."""
    store = _loaded_store(spark, data_dir, "layer-scan")
    jobs.full_refresh(spark, store)
    return tables.read_table(spark, store.root, "staging")


LAYER_SCAN_SQL = STAGING_SQL


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging written with one folder per trip date, read back."""
    store = new_store(spark, "partitioned")
    tables.write_table(transforms.staging_of_source(trips(spark, data_dir)), store.staging, "trip_date")
    return tables.read_table(spark, store.root, "staging")


PARTITIONED_WRITE_SQL = STAGING_SQL


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging written by date, clustered by payment type and company, read back."""
    store = new_store(spark, "clustered")
    tables.write_table(
        transforms.staging_of_source(trips(spark, data_dir)), store.staging, "trip_date", ("payment_type", "company")
    )
    return tables.read_table(spark, store.root, "staging")


CLUSTERED_WRITE_SQL = STAGING_SQL


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the daily mart twice (first of November only, then all); read it back."""
    store = new_store(spark, "materialize")
    s = transforms.staging_of_source(trips(spark, data_dir))
    tables.materialize_table(marts.trips_daily(s.where(F.col("trip_date") < F.lit(dt.date(2023, 12, 1)))), store.daily_mart)
    tables.materialize_table(marts.trips_daily(s), store.daily_mart)
    return tables.read_table(spark, store.root, "daily_mart")


MATERIALIZE_TABLE_SQL = with_marts("SELECT * FROM d")


def add_areas_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where demand begins and ends: a full store without areas gains them for all its days, twice; read the area mart back."""
    store = _loaded_store(spark, data_dir, "add-areas")
    jobs.full_refresh(spark, store)
    jobs.build_marts(spark, store)
    for _ in range(2):
        area_mart = areas.add_areas(spark, trips(spark, data_dir), store)
    return area_mart


ADD_AREAS_TO_STORE_SQL = """
WITH t AS (
  SELECT CAST(timezone('UTC', trip_start_timestamp) AS DATE) AS trip_date, CAST(trip_total AS DECIMAL(38,9)) AS total,
         coalesce(CAST(pickup_community_area AS VARCHAR), 'Unknown') AS pickup, coalesce(CAST(dropoff_community_area AS VARCHAR), 'Unknown') AS dropoff
  FROM taxi_trips WHERE trip_start_timestamp IS NOT NULL
), ends AS (
  SELECT trip_date, pickup AS area, 1 AS begins, total FROM t UNION ALL SELECT trip_date, dropoff, 0, NULL FROM t
)
SELECT trip_date, area, CAST(sum(begins) AS BIGINT) AS pickups, CAST(sum(1 - begins) AS BIGINT) AS dropoffs, CAST(sum(total) AS DECIMAL(38,9)) AS revenue_total
FROM ends GROUP BY trip_date, area"""


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both marts from a fully refreshed staging, check them, and read the daily mart back."""
    store = _loaded_store(spark, data_dir, "build-marts")
    jobs.full_refresh(spark, store)
    report = jobs.check_store(spark, store).collect()
    failed = [r for r in report if r.failures]
    if failed or len(report) != 7:
        raise AssertionError(f"mart checks failed or were skipped: {failed}")
    return tables.read_table(spark, store.root, "daily_mart")


BUILD_MARTS_SQL = with_marts("SELECT * FROM d")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks after a first staging build keyed on the vehicle id; marts only if staging passes."""
    store = new_store(spark, "quality")
    jobs.load_all(spark, trips(spark, data_dir), store, id_column="taxi_id")
    jobs.full_refresh(spark, store)
    return jobs.check_store(spark, store)


QUALITY_REPORT_SQL = """
SELECT 'staging' AS table_name, 'trip_id' AS column_name, 'not_null' AS check_name,
       count(*) FILTER (WHERE taxi_id IS NULL) AS failures
FROM taxi_trips WHERE trip_start_timestamp IS NOT NULL
UNION ALL SELECT 'staging', 'trip_date', 'not_null', 0
UNION ALL SELECT 'staging', 'payment_type', 'not_null', 0
"""


def refresh_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the lookback slice (as_of 2023-12-15) of a full raw table into a
    staging that only holds trips delivered before 2023-12-10."""
    store = _loaded_store(spark, data_dir, "refresh")
    source = trips(spark, data_dir)
    cutoff = dt.datetime(2023, 12, 10, tzinfo=dt.timezone.utc)
    early = source.where(F.col("delivered_at") < F.lit(cutoff))
    jobs.write_staging(transforms.staging_of_source(early), store)
    jobs.refresh_staging(spark, store, as_of=dt.date(2023, 12, 15))
    return tables.read_table(spark, store.root, "staging")


REFRESH_STAGING_SQL = with_marts(
    "SELECT s.* FROM s JOIN taxi_trips t USING (trip_id) "
    "WHERE t.delivered_at < TIMESTAMPTZ '2023-12-10 00:00:00+00' OR s.trip_date >= DATE '2023-12-08'"
)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily run for 2023-11-15 on an empty store, run twice; the report."""
    store = new_store(spark, "daily-run")
    source = trips(spark, data_dir)
    jobs.run_day(spark, source, store, RUN_DATE, RUN_DATE)
    return jobs.run_day(spark, source, store, RUN_DATE, RUN_DATE)


_SEVEN_ZERO = """
SELECT * FROM (VALUES ('staging', 'trip_id', 'not_null', 0), ('staging', 'trip_date', 'not_null', 0),
 ('staging', 'payment_type', 'not_null', 0), ('daily_mart', 'trip_date', 'not_null', 0),
 ('daily_mart', 'trip_date', 'unique', 0), ('payment_mart', 'trip_date', 'not_null', 0),
 ('payment_mart', 'payment_type', 'not_null', 0)) v(table_name, column_name, check_name, failures)
"""
DAILY_RUN_SQL = _SEVEN_ZERO


def _content(spark: SparkSession, store, layer: str) -> tuple:
    """Rows of a layer and a sum over their hashes: equal for equal content in any order."""
    table = tables.read_table(spark, store.root, layer)
    return tuple(table.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first())


def daily_run_taxi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run keyed on the vehicle id: the 2023-11-15 report.

    The following day's run is attempted too; it must stop with an
    ambiguous-merge error and leave staging as the first run wrote it.
    """
    store = new_store(spark, "daily-taxi-key")
    source = trips(spark, data_dir)
    report = jobs.run_day(spark, source, store, RUN_DATE, RUN_DATE, id_column="taxi_id")
    rows = report.collect()
    layers = ("staging", "daily_mart", "payment_mart")
    before = {layer: _content(spark, store, layer) for layer in layers}
    following = RUN_DATE + dt.timedelta(days=1)
    try:
        jobs.run_day(spark, source, store, following, id_column="taxi_id")
    except AmbiguousMergeError:
        pass
    else:
        raise AssertionError("a batch that repeats vehicle ids must fail the merge")
    if before != {layer: _content(spark, store, layer) for layer in layers}:
        raise AssertionError("a failed merge must leave staging and the marts as they were")
    if tables.read_partition(spark, store.raw, following).isEmpty():
        raise AssertionError("raw must hold the day whose merge failed")
    return spark.createDataFrame(rows, schema.QUALITY_REPORT)


DAILY_RUN_TAXI_KEY_SQL = """
WITH n AS (
  SELECT count(*) AS n FROM taxi_trips
  WHERE CAST(timezone('UTC', trip_start_timestamp) AS DATE) = DATE '2023-11-15' AND taxi_id IS NULL
),
checks(table_name, column_name, check_name, pos) AS (VALUES ('staging', 'trip_id', 'not_null', 1),
 ('staging', 'trip_date', 'not_null', 2), ('staging', 'payment_type', 'not_null', 3),
 ('daily_mart', 'trip_date', 'not_null', 4), ('daily_mart', 'trip_date', 'unique', 5),
 ('payment_mart', 'trip_date', 'not_null', 6), ('payment_mart', 'payment_type', 'not_null', 7))
SELECT table_name, column_name, check_name, CASE WHEN pos = 1 THEN n ELSE 0 END AS failures
FROM checks, n WHERE pos <= 3 OR n = 0
"""


def sequential_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily runs for every day of the span, in order; staging afterwards."""
    store = new_store(spark, "sequential")
    jobs.run_days(spark, trips(spark, data_dir), store, _days(*SPAN))
    return tables.read_table(spark, store.root, "staging")


SEQUENTIAL_DAILY_RUNS_SQL = STAGING_SQL


def verify_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per layer and date after daily runs for every day of the span."""
    store = new_store(spark, "verify")
    jobs.run_days(spark, trips(spark, data_dir), store, _days(*SPAN))
    return jobs.verify_layers(spark, store)


VERIFY_LAYERS_SQL = """
WITH t AS (SELECT CAST(timezone('UTC', trip_start_timestamp) AS DATE) AS trip_date, count(*) AS n
           FROM taxi_trips WHERE trip_start_timestamp IS NOT NULL GROUP BY 1)
SELECT 'raw' AS layer, trip_date, n AS trips_cnt FROM t
UNION ALL SELECT 'staging', trip_date, n FROM t
UNION ALL SELECT 'daily_mart', trip_date, n FROM t
UNION ALL SELECT 'payment_mart', trip_date, n FROM t
"""


def backfill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the requested days into a store that already holds every day;
    per chosen day, rows in raw and staging and trips in the daily mart."""
    store = _loaded_store(spark, data_dir, "backfill")
    jobs.full_refresh(spark, store)
    days = jobs.requested_days(load(spark, data_dir, "load_requests"), "backfill")
    jobs.backfill(spark, trips(spark, data_dir), store, days).collect()
    return backfill_summary(spark, store, days)


def backfill_summary(spark: SparkSession, store, days: list[dt.date]) -> DataFrame:
    """Per chosen day: raw rows, staging rows and daily mart trips (0 when absent)."""
    chosen = spark.createDataFrame([(d,) for d in days], "trip_date date")
    in_days = F.col("trip_date").isin(days)

    def per_day(df, name, agg):
        return df.where(in_days).groupBy("trip_date").agg(agg.alias(name))

    raw = per_day(tables.read_table(spark, store.root, "raw"), "raw_rows", F.count(F.lit(1)))
    stg = per_day(tables.read_table(spark, store.root, "staging"), "staging_rows", F.count(F.lit(1)))
    mart = per_day(tables.read_table(spark, store.root, "daily_mart"), "mart_trips", F.sum("trips_cnt"))
    out = chosen.join(raw, "trip_date", "left").join(stg, "trip_date", "left").join(mart, "trip_date", "left")
    return out.select(
        "trip_date",
        *[F.coalesce(c, F.lit(0)).cast(T.LongType()).alias(c) for c in ("raw_rows", "staging_rows", "mart_trips")],
    )


BACKFILL_DATES_SQL = """
WITH days AS (
  SELECT DISTINCT CAST(run_date AS DATE) AS trip_date FROM load_requests
  WHERE action = 'backfill' AND regexp_full_match(run_date, '\\d{4}-\\d{2}-\\d{2}') AND TRY_CAST(run_date AS DATE) IS NOT NULL
), t AS (
  SELECT CAST(timezone('UTC', trip_start_timestamp) AS DATE) AS trip_date, count(*) AS n
  FROM taxi_trips WHERE trip_start_timestamp IS NOT NULL GROUP BY 1
)
SELECT days.trip_date, coalesce(t.n, 0) AS raw_rows, coalesce(t.n, 0) AS staging_rows, coalesce(t.n, 0) AS mart_trips
FROM days LEFT JOIN t USING (trip_date)
"""


def replay_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every load request processed in order on an empty store; one status row each."""
    store = new_store(spark, "replay")
    return jobs.replay_requests(spark, trips(spark, data_dir), store, load(spark, data_dir, "load_requests"))


#: Bounds of successive loads by delivery time: first of December, first of January.
DELIVERY_BOUNDS = (None, dt.datetime(2023, 12, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), None)


def load_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three loads by delivery time into an empty store; per run and date that gained trips, the date's figures right after."""
    store, source = new_store(spark, "deliveries"), trips(spark, data_dir)
    runs = []
    for run_no, (since, until) in enumerate(zip(DELIVERY_BOUNDS, DELIVERY_BOUNDS[1:]), start=1):
        runs.append(repair.load_delivered(spark, source, store, since, until).select(F.lit(run_no).alias("run_no"), "*"))
    return runs[0].unionByName(runs[1]).unionByName(runs[2])


LOAD_LATE_DELIVERIES_SQL = """
WITH t AS (
  SELECT CAST(timezone('UTC', trip_start_timestamp) AS DATE) AS trip_date, CAST(trip_total AS DECIMAL(38,9)) AS total,
         1 + CAST(delivered_at >= TIMESTAMPTZ '2023-12-01 00:00:00+00' AS INTEGER)
           + CAST(delivered_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AS INTEGER) AS run_no
  FROM taxi_trips WHERE trip_start_timestamp IS NOT NULL
), g AS (SELECT run_no, trip_date, count(*) AS new_trips FROM t GROUP BY ALL)
SELECT g.run_no, g.trip_date, new_trips, count(*) AS trips_cnt, CAST(sum(total) AS DECIMAL(38,9)) AS revenue_total
FROM g JOIN t ON t.trip_date = g.trip_date AND t.run_no <= g.run_no GROUP BY ALL
"""
