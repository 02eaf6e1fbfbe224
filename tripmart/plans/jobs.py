"""The daily batch and its maintenance jobs, as functions over a store.

A store is a root folder holding ``raw`` (typed source rows by UTC start
date), ``lake`` (Parquet snapshots of raw days under ``date=YYYY-MM-DD``),
``staging`` (cleaned trips, merged on the key), ``daily_mart`` and
``payment_mart``. Every job can be re-run: a day is replaced rather than
appended (unless ``mode='append'`` is asked for), and the staging merge is
idempotent for batches with unique keys.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, wait
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F, types as T

from tripmart import schema
from tripmart.functions import dates
from tripmart.operators import feed as feed_ops
from tripmart.operators import marts, quality, transforms
from tripmart.operators.upsert import AmbiguousMergeError, KeyFilter, matched_rows, merged_rows
from tripmart.sources import files, tables
from tripmart.sources.tables import Store

#: For batches of at most this many rows (so at most this many distinct keys), a
#: filter of their keys (about 40 MB) is broadcast to the key scan of staging, so
#: the large table is never shuffled for the merge.
BROADCAST_KEY_LIMIT = 16_000_000

#: Longer lists of keys are never sent to every executor. By the size of their well packed
#: files, Spark would take lists of a million ids for small ones.
SHORT_LIST = 100_000

LOOKBACK_DAYS = 7


def concurrently(*steps):
    """Run independent steps as concurrent Spark jobs and return their results.

    Spark schedules jobs submitted from several threads side by side, so
    small jobs that would each leave most task slots idle overlap. The first
    failure is raised after every step has finished.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        wait(futures)
    return [f.result() for f in futures]


# -- raw and lake -------------------------------------------------------------


def create_raw_table(spark: SparkSession, store: Store) -> bool:
    """Create the empty raw table unless it exists."""
    return tables.create_raw_table(spark, store.raw)


def day_rows(source: DataFrame, day: dt.date | str, id_column: str = "trip_id", areas: tuple[str, ...] = ()) -> DataFrame:
    """One UTC day of a source as stored raw rows (twelve columns, ``areas`` and ``trip_date``)."""
    day = dates.parse_day(day)
    return transforms.to_raw(transforms.on_day(source, day), id_column, areas).withColumn("trip_date", F.lit(day))


def ingest_day(
    spark: SparkSession,
    source: DataFrame,
    store: Store,
    run_date: dt.date | str,
    id_column: str = "trip_id",
    mode: str = "append",
) -> None:
    """Load the source trips that start on ``run_date`` (UTC) into raw.

    ``append`` adds the rows without deduplication, as a bare insert does,
    so running a day twice doubles it. ``replace`` overwrites the day's
    partition, so a re-run leaves it as one run would (an empty day is
    cleared too).
    """
    if mode not in ("append", "replace"):
        raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
    day = dates.parse_day(run_date)
    finish_open_swap(spark, store)
    tables.create_raw_table(spark, store.raw)
    rows = day_rows(source, day, id_column, tables.area_columns(spark, store))
    if mode == "append":
        tables.write_table(rows, store.raw, "trip_date", mode="append")
    else:
        tables.replace_partitions(rows, store.raw, schema.RAW_STORED, [day])


def export_day(spark: SparkSession, store: Store, run_date: dt.date | str) -> str:
    """Snapshot one raw day into the lake folder ``date=YYYY-MM-DD`` (overwriting it)."""
    day = dates.parse_day(run_date)
    return tables.export_partition(tables.read_partition(spark, store.raw, day), store.lake, day)


def export_days(spark: SparkSession, store: Store, days: Iterable[dt.date]) -> None:
    """Rewrite the lake folders of several days in one job; days without raw rows are cleared."""
    days = sorted({dates.parse_day(d) for d in days})
    raw = tables.read_raw(spark, store).where(F.col("trip_date").isin(days))
    lake_rows = raw.select(*schema.RAW.names, F.col("trip_date").alias("date"))
    lake_schema = T.StructType([*schema.RAW.fields, T.StructField("date", T.DateType())])
    tables.replace_partitions(lake_rows, store.lake, lake_schema, days, partition_by="date", placed=files.well_filled(spark, store.raw))


# -- staging ------------------------------------------------------------------


def staging_from_raw(raw: DataFrame) -> DataFrame:
    """Staging rows of stored raw rows (NULL starts dropped, columns re-typed), with areas if raw has them."""
    started = transforms.with_start_time(raw)
    return started.select(*transforms.staging_columns(started), *[c for c in schema.AREA_COLUMNS if c in raw.columns])


def write_staging(df: DataFrame, store: Store, placed: bool = False) -> None:
    """Overwrite all of staging, by date, clustered by payment type and company; ``placed`` rows already lie by date."""
    finish_open_swap(df.sparkSession, store)
    tables.materialize_table(df, store.staging, "trip_date", ("payment_type", "company"), placed)


def full_refresh(spark: SparkSession, store: Store) -> None:
    """Rebuild staging from all of raw, with no lookback and no merge.

    Recovers late rows that missed every lookback and any failed write,
    since raw holds everything. Repeated raw rows stay repeated. Trips that
    feed merges have corrected keep their corrected version.
    """
    finish_open_swap(spark, store)
    files.write_note(spark, store.stale_marts, json.dumps([ALL_DATES]))
    write_staging(tables.gather(*expected_parts(spark, store)), store, placed=True)


def expected_staging(spark: SparkSession, store: Store, days: Iterable[dt.date] | None = None) -> DataFrame:
    """What staging should hold of all of raw, or of some dates: raw's trips, in the version that feed merges gave them."""
    loose, placed = expected_parts(spark, store, days)
    return placed if loose is None else loose if placed is None else loose.unionByName(placed)


def expected_parts(spark: SparkSession, store: Store, days: Iterable[dt.date] | None = None) -> tuple[DataFrame | None, DataFrame | None]:
    """The rows of :func:`expected_staging` in two parts, as :func:`tables.gather` takes them.

    Trips that the feed surely never named are read from raw as they lie there. Only the others meet the feed's versions.
    """
    raw, corrected = tables.read_raw(spark, store), _feed_versions(spark, store)
    chosen = F.lit(True) if days is None else F.col("trip_date").isin(sorted(days))
    filled = files.well_filled(spark, store.raw)
    if corrected is None:
        rows = staging_from_raw(raw.where(chosen))
        return (None, rows) if filled else (rows, None)
    trips = staging_from_raw(raw)
    seen = tables.read_path(spark, store.feed_arrivals, schema.FEED_ARRIVALS).count()  # no fewer than the trips with a version
    if not filled or seen > BROADCAST_KEY_LIMIT:
        return merged_rows(trips, corrected).where(chosen), None
    maybe, others = KeyFilter(corrected.select("trip_id"), "trip_id", seen).split(trips)
    return merged_rows(maybe, corrected).where(chosen), others.where(chosen)


def _feed_versions(spark: SparkSession, store: Store, trips: DataFrame | None = None) -> DataFrame | None:
    """Current versions of the trips that feed merges have seen, as staging rows; None if there was no such merge.

    With ``trips``, only those whose ``trip_id`` is in it: other trips leave the log
    before its rows are shuffled, so the work grows with the batch and not with the log.
    """
    finish_open_swap(spark, store)
    if not files.has_table(spark, store.feed_arrivals):
        return None
    arrivals = tables.read_path(spark, store.feed_arrivals, schema.FEED_ARRIVALS)
    if trips is not None:
        arrivals = arrivals.join(trips.select("trip_id").distinct(), "trip_id", "left_semi")
    return feed_ops.current_versions(feed_ops.joined_arrivals(arrivals)).select(*schema.STAGING.names)


def stage(df: DataFrame, store: Store, purpose: str, partition_by: str | None = None) -> tuple[DataFrame, str]:
    """Write an intermediate result to a scratch folder of the store and read it back.

    This cuts the lineage (a retried task re-reads the folder instead of
    recomputing the plan) and lets a job overwrite a table it read from.
    """
    path = store.scratch(purpose)
    w = df.write.options(**files.COMPACT).mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns), path


#: Names the log of feed versions in the note of an open swap.
FEED_LOG = "feed_arrivals"

#: A log of more files than this is rewritten after a merge.
FEED_LOG_FILES = 256

#: Stands for every date among the dates with stale marts.
ALL_DATES = "all"


def _stale_dates(spark: SparkSession, store: Store) -> set[str]:
    """Dates (ISO text, or ``ALL_DATES``) that changed in staging since the marts were built."""
    return set(json.loads(files.read_note(spark, store.stale_marts) or "[]"))


def _with_stale(spark: SparkSession, store: Store, days) -> set[dt.date] | None:
    """``days`` and those that stopped runs left with stale marts; None if that is every date, as with marts not yet written in full."""
    stale = _stale_dates(spark, store)
    built = [store.daily_mart, store.payment_mart, *([store.area_mart] if tables.area_columns(spark, store) else [])]
    whole = all(files.has_table(spark, mart) for mart in built)
    return None if ALL_DATES in stale or not whole else set(days) | {dates.parse_day(d) for d in stale}


def _swap(spark: SparkSession, store: Store, path: str, days: Iterable[dt.date], layer: str = "staging") -> None:
    """Replace dates of staging (or raw), or the whole feed log, with the rows at ``path`` and close the note about it."""
    if layer == FEED_LOG:
        log = tables.read_path(spark, path, schema.FEED_ARRIVALS)
        log.write.options(**files.MARKED, **files.COMPACT).mode("overwrite").parquet(store.feed_arrivals)
    else:
        columns = tables.layer_schema(spark, store, layer)
        rows = spark.read.schema(columns).parquet(path).select(*columns.names)
        clustered = ("payment_type", "company") if layer == "staging" else ()
        tables.replace_partitions(rows, store.path(layer), columns, days, "trip_date", clustered, placed=True)
    files.write_note(spark, store.open_swap, "")


def finish_open_swap(spark: SparkSession, store: Store) -> None:
    """Finish the swap of rebuilt dates that a stopped run left open, if there is one.

    Every job calls this before it writes to raw or staging. The rebuilt rows were complete before the swap began, so writing them
    again gives what the stopped run would have left. Their scratch folder,
    made by the other run, stays.
    """
    note = files.read_note(spark, store.open_swap)
    if note:
        opened = json.loads(note)
        _swap(spark, store, opened["path"], [dates.parse_day(d) for d in opened["days"]], opened.get("layer", "staging"))


def row_hash(columns: Iterable[str]) -> Column:
    """A hash of these columns that also tells which of them are NULL, as Spark's hash skips those."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def date_prints(df: DataFrame, key: str = "trip_id", columns: Iterable[str] = schema.STAGING.names) -> dict[dt.date, tuple]:
    """For each date, what tells whether two tables hold the same rows on it: their number and the sum of their hashes.

    The hashes cover ``columns``. A flag says whether some rows have no key. One small row for each date reaches the driver.
    """
    rows = df.select("trip_date", row_hash(columns).cast("decimal(38,0)").alias("h"), F.col(key).isNull().alias("keyless"))
    prints = rows.groupBy("trip_date").agg(F.count(F.lit(1)), F.sum("h"), F.max("keyless"))
    return {r[0]: tuple(r)[1:] for r in prints.collect()}


def key_list(keys: DataFrame, most: int) -> DataFrame:
    """``keys``, at most ``most`` rows, as the right side of a join that broadcasts them only if they are few."""
    return keys if most <= SHORT_LIST else keys.hint("merge")


def rows_of(df: DataFrame, keys: DataFrame, most: int, key: str = "trip_id") -> DataFrame:
    """The rows of ``df`` whose key is among ``keys``, which have at most ``most`` rows; few others are shuffled."""
    if SHORT_LIST < most <= BROADCAST_KEY_LIMIT:
        df = KeyFilter(keys, key, most).split(df)[0]
    return df.join(key_list(keys.select(key), most), key, "left_semi")


def _metrics(obs: Observation) -> dict | None:
    """Observed metrics, or None when none were collected (the observed plan
    was found empty at run time and pruned before it ran)."""
    try:
        return obs.get
    except Exception:
        return None


def _single_keys(spark: SparkSession, store: Store, key: str, check: bool = False) -> bool:
    """Whether no key is known to repeat in staging; with ``check``, staging is examined unless that was done.

    The finding is noted with the table's files, so it holds only as long as they stay.
    """
    target = tables.read_table(spark, store.root, "staging")
    state = _staging_state(target, key)
    note = json.loads(files.read_note(spark, store.single_keys) or "{}")
    if note.get("state") == state:
        return note["single"]
    if not check:
        return False
    single = target.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").isEmpty()
    files.write_note(spark, store.single_keys, json.dumps({"state": state, "single": single}))
    return single


def _staging_state(target: DataFrame, key: str) -> str:
    """Changes whenever staging's files do."""
    return hashlib.sha256("\n".join([key, *sorted(target.inputFiles())]).encode()).hexdigest()


class _Matches:
    """How a batch's keys meet staging: one small row for each date reaches the driver.

    ``rows`` has the number of staging rows that the batch replaces on each date (right
    unless some move), ``days`` all dates with such rows, ``moved`` the keys of rows on
    another date than the batch's, ``copies`` the most staging rows of one key, and
    ``repeats`` the most batch rows of one key, ``ambiguous`` that of a key in staging.
    """

    def __init__(self, target_keys: DataFrame, batch_keys: DataFrame, key: str):
        held = target_keys.groupBy(key).agg(
            F.count(F.lit(1)).alias("n"), F.min("trip_date").alias("first"), F.max("trip_date").alias("last"), F.collect_set("trip_date").alias("days")
        )
        stays = F.col("first").eqNullSafe(F.col("batch_date")) & F.col("last").eqNullSafe(F.col("batch_date"))
        found = batch_keys.join(held, key, "left").groupBy("first").agg(
            F.sum("n").alias("rows"), F.max("n").alias("copies"), F.max("batch_rows").alias("repeats"),
            F.count_if(~stays).alias("moved"), F.array_distinct(F.flatten(F.collect_set("days"))).alias("days"),
        ).collect()
        met = [r for r in found if r["first"] is not None]
        self.rows = {r["first"]: r["rows"] for r in met}
        self.days = {day for r in met for day in r["days"]}
        self.moved = sum(r["moved"] for r in met)
        self.copies = max([0, *(r["copies"] for r in met)])
        self.repeats = max([0, *(r["repeats"] for r in found)])
        self.ambiguous = max([0, *(r["repeats"] for r in met)]) > 1


def merge_into_staging(
    spark: SparkSession,
    store: Store,
    batch: DataFrame,
    key: str = "trip_id",
    stage_batch: bool = True,
    removed: DataFrame | None = None,
    first_time: DataFrame | None = None,
    since: dt.date | None = None,
    placed: bool = False,
) -> set[dt.date]:
    """Upsert staging-shaped ``batch`` into stored staging on ``key``.

    Rows whose key is in ``removed`` but not in the batch are taken out. Where staging
    has areas and the batch doesn't, replaced trips keep theirs. What
    staging holds of the trips in ``first_time`` is kept in ``feed_originals``
    before it changes. ``since`` says that the batch has no earlier dates,
    ``placed`` that its rows lie by date, as those of raw do.

    1. The rows of the batch and of its dates in staging are counted and hashed by
       date. With ``stage_batch`` the batch is first written to scratch, so an
       expensive batch plan runs once; a cheap batch such as a raw date slice is
       simply re-read.
    2. Dates that are the same on both sides are left out, if no key repeats in
       staging: their rows would only replace themselves. So a daily run looks up the
       keys of the days that changed, not those of its whole lookback.
    3. One job joins the batch's key counts with the (key, date) pairs of
       all of staging, finding ambiguous keys and the dates of matched rows.
       Only a column-pruned key scan touches all of staging; with a bounded
       number of batch rows a :class:`KeyFilter` is broadcast to it, so only keys that
       are probably in the batch are shuffled. A hot key costs one row per task.
       A key of the batch that staging has on a date left out brings all dates back in.
    4. An ambiguous key raises before anything is written.
    5. The affected dates (the batch's and those of matched rows) are rebuilt
       from their current rows and the batch. If no row moves to another date,
       dates that would stay as they are drop out. Rows without a key are always
       inserted, so they change a date. Current rows are joined with the batch only on
       dates where it replaces some of them but not all.
    6. The rebuilt dates are written to scratch, noted, and only then swapped
       in; dates left without rows are cleared. Only rows that are new or may be in the
       batch are shuffled for it, unless staging has many small files. After a stop, the next merge
       or rebuild finishes the swap first, so no trip is lost or doubled.

    The rewritten dates are also noted as stale in the marts, until those are
    rebuilt. Returns the rewritten dates.
    """
    finish_open_swap(spark, store)
    target = tables.read_table(spark, store.root, "staging")
    batch = batch.select(*schema.STAGING.names, *[c for c in target.columns if c in schema.AREA_COLUMNS and c in batch.columns])
    batch_path = None
    if stage_batch:
        batch, batch_path = stage(batch, store, "merge-batch")
    try:
        return _merge(spark, store, target, batch, key, removed, first_time, since, placed and not stage_batch)
    finally:
        if batch_path:
            files.delete_own(spark, batch_path)


def _merge(
    spark: SparkSession, store: Store, target: DataFrame, batch: DataFrame, key: str, removed: DataFrame | None, first_time: DataFrame | None,
    since: dt.date | None, placed: bool,
) -> set[dt.date]:
    """The merge of :func:`merge_into_staging`, after the batch was staged."""
    on = lambda df, days: df.where(F.col("trip_date").isin(sorted(days)))
    if since is None:
        prints = date_prints(batch, key, batch.columns)
        before = date_prints(on(target, prints), key, batch.columns) if prints else {}
    else:
        prints, before = concurrently(
            lambda: date_prints(batch, key, batch.columns), lambda: date_prints(target.where(F.col("trip_date") >= F.lit(since)), key, batch.columns)
        )
    n_removed = removed.count() if removed is not None else 0
    if not prints and not n_removed:
        return set()
    changed = {day for day, (*rows, keyless) in prints.items() if keyless or rows != list(before.get(day, ())[:2])}
    may_skip = not n_removed and first_time is None and len(changed) < len(prints)
    single = _single_keys(spark, store, key, check=may_skip)
    if may_skip and single and not changed:
        return set()

    def look_up(days: Iterable[dt.date]) -> tuple[DataFrame, KeyFilter | None, _Matches]:
        """The keys of these dates of the batch, their filter if they aren't too many, and how they meet staging."""
        keys = on(batch, days).where(F.col(key).isNotNull())
        counts = keys.groupBy(key).agg(F.count(F.lit(1)).alias("batch_rows"), F.max("trip_date").alias("batch_date"))
        if n_removed:
            gone = removed.join(counts, key, "left_anti")
            counts = counts.unionByName(gone.select(key, F.lit(0).alias("batch_rows"), F.lit(None).cast("date").alias("batch_date")))
            keys = keys.select(key).unionByName(removed.select(key))
        # Rows bound the number of distinct keys from above, so this is a proven size bound.
        most = sum(prints[day][0] for day in days) + n_removed
        near = KeyFilter(keys, key, most) if most <= BROADCAST_KEY_LIMIT else None
        held = target.select(key, "trip_date").where(F.col(key).isNotNull())
        return key_list(keys.select(key), most), near, _Matches(near.split(held)[0] if near else held, counts, key)

    keys, near, met = look_up(changed if may_skip and single else prints)
    if may_skip and single and met.moved and not met.ambiguous:
        keys, near, met = look_up(prints)
    if met.ambiguous:
        raise AmbiguousMergeError(f"merge on {key} is ambiguous: the batch repeats keys that already exist in staging")
    split = near.split if near else lambda df: (df, df.limit(0))
    if first_time is not None:
        held = split(on(target, met.days))[0].join(first_time, key, "left_semi")
        originals = held.groupBy(key).agg(F.min(F.struct(*schema.STAGING.names)).alias("original"))
        first_time.join(originals, key, "left").write.options(**files.COMPACT).mode("append").parquet(store.feed_originals)
    affected = set(prints) | met.days if met.moved else changed
    if not affected:
        return set()

    incoming = on(batch, affected)
    loose, still = [], []
    if met.copies > 1 or set(target.columns) - set(batch.columns):
        placed = False
        replaced = split(on(target, affected))[0].join(keys, key, "left_semi")
        incoming = (
            incoming.join(matched_rows(replaced, batch, key), key, "left")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.coalesce("_target_rows", F.lit(1)).cast(T.IntegerType()))))
        )
    (still if placed else loose).append(incoming.select(*target.columns))
    whole = set() if met.moved else {day for day in affected if day not in met.rows}
    mixed = affected if met.moved else {day for day in affected - whole if met.rows[day] < before[day][0]}
    if whole & set(before):
        still.append(on(target, whole))
    if mixed:
        maybe, others = split(on(target, mixed))
        loose.append(maybe.join(keys, key, "left_anti").select(*target.columns))
        still += [others] if near else []
    if not files.well_filled(spark, store.staging):
        loose, still = loose + still, []
    replace_dates(spark, store, *[reduce(DataFrame.unionByName, part) if part else None for part in (loose, still)], affected)
    if single and met.repeats <= 1:
        state = _staging_state(tables.read_table(spark, store.root, "staging"), key)
        files.write_note(spark, store.single_keys, json.dumps({"state": state, "single": True}))
    return affected


def replace_dates(
    spark: SparkSession, store: Store, loose: DataFrame | None, placed: DataFrame | None, days: set[dt.date], layer: str = "staging"
) -> None:
    """Replace dates of staging (or raw) with these rows (see :func:`tables.gather`), which may be read from the table itself.

    The rows are complete in scratch before the first date changes, so the next
    job that writes can finish a stopped swap. With staging, the marts' dates are noted as stale.
    """
    _, path = stage(tables.gather(loose, placed), store, "merged", "trip_date")
    named = sorted(d.isoformat() for d in days)
    if layer == "staging":
        files.write_note(spark, store.stale_marts, json.dumps(sorted(_stale_dates(spark, store) | set(named))))
    files.write_note(spark, store.open_swap, json.dumps({"path": path, "days": named, "layer": layer}))
    _swap(spark, store, path, days, layer)
    files.delete_own(spark, path)


def refresh_staging(
    spark: SparkSession,
    store: Store,
    as_of: dt.date | str | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    full: bool = False,
    key: str = "trip_id",
) -> set[dt.date] | None:
    """Bring staging up to date with raw.

    The first build (no staging yet) and ``full=True`` rebuild staging from
    all of raw. Otherwise raw dates from ``as_of`` minus ``lookback_days``
    onward (no upper bound; ``as_of`` defaults to today) are merged on
    ``key``, but for trips that the feed has corrected. Returns the dates the
    merge rewrote, or None after a full rebuild.
    """
    if full or not files.has_table(spark, store.staging):
        full_refresh(spark, store)
        return None
    as_of = dates.parse_day(as_of) if as_of is not None else dt.date.today()
    since = as_of - dt.timedelta(days=lookback_days)
    raw = tables.read_from(spark, store.raw, since, tables.layer_schema(spark, store, "raw"))
    batch = staging_from_raw(raw)
    corrected = _feed_versions(spark, store, batch)
    if corrected is not None:
        batch = batch.join(corrected.select("trip_id"), "trip_id", "left_anti")
    return merge_into_staging(spark, store, batch, key, stage_batch=corrected is not None, since=since, placed=files.well_filled(spark, store.raw))


# -- marts and checks ---------------------------------------------------------


def build_marts(spark: SparkSession, store: Store) -> tuple[DataFrame, DataFrame]:
    """Rebuild both marts from staging (and the area mart, if the store has areas), replacing their previous contents.

    Staging is scanned once, into per (date, payment type) sums and counts;
    both marts roll up from that small table, which is staged so neither
    mart write re-reads staging.
    """
    staging = tables.read_table(spark, store.root, "staging")
    totals, totals_path = stage(marts.day_payment_totals(staging), store, "mart-totals")
    _write_marts(store, totals)
    _write_area_mart(spark, store)
    files.write_note(spark, store.stale_marts, "")
    files.delete_own(spark, totals_path)
    return _read_marts(spark, store)


def _write_marts(store: Store, totals: DataFrame) -> None:
    """Overwrite both marts from staged totals; the two writes run as concurrent Spark jobs.

    A mart has a few rows for each day, so it is one small table without day folders.
    """
    _overwrite_marts(store, marts.daily_from_totals(totals), marts.payment_from_totals(totals))


def _write_area_mart(spark: SparkSession, store: Store, days: Iterable[dt.date] | None = None) -> None:
    """Rebuild the area mart, or some dates of it, if the store has areas."""
    if not tables.area_columns(spark, store):
        return
    staging = tables.read_table(spark, store.root, "staging")
    if days is None:
        tables.materialize_table(marts.areas_daily(staging), store.area_mart)
    elif days:
        rows = marts.areas_daily(staging.where(F.col("trip_date").isin(days)))
        tables.replace_partitions(rows, store.area_mart, schema.AREA_MART, days)


def _overwrite_marts(store: Store, daily: DataFrame, payment: DataFrame) -> None:
    concurrently(
        lambda: tables.materialize_table(daily, store.daily_mart, None, ("trip_date",)),
        lambda: tables.materialize_table(payment, store.payment_mart, None, ("trip_date", "payment_type")),
    )


def _read_marts(spark: SparkSession, store: Store) -> tuple[DataFrame, DataFrame]:
    return (
        tables.read_table(spark, store.root, "daily_mart"),
        tables.read_table(spark, store.root, "payment_mart"),
    )


def rebuild_marts_for(spark: SparkSession, store: Store, days) -> None:
    """Recompute both marts for the given dates only and swap those dates in.

    Only those staging dates are read (partition pruning) and rewritten; a
    date with no staging rows left loses its mart rows. Dates that a stopped
    run changed in staging but not in the marts are rebuilt too.
    """
    days = _with_stale(spark, store, days)
    if days is None:
        build_marts(spark, store)
        return
    days = sorted(days)
    if not days:
        return
    staging = tables.read_table(spark, store.root, "staging").where(F.col("trip_date").isin(days))
    totals, path = stage(marts.day_payment_totals(staging), store, "mart-delta")
    _replace_marts(spark, store, totals, days)
    _write_area_mart(spark, store, days)
    files.write_note(spark, store.stale_marts, "")
    files.delete_own(spark, path)


def _replace_marts(spark: SparkSession, store: Store, totals: DataFrame, days) -> None:
    """Rewrite both marts with the given days taken from ``totals``; the result is staged, as a table can't be read while it is replaced."""
    fresh = (marts.daily_from_totals(totals), marts.payment_from_totals(totals))
    merged = [old.where(~F.col("trip_date").isin(days)).unionByName(new) for old, new in zip(_read_marts(spark, store), fresh)]
    (daily, daily_path), (payment, payment_path) = concurrently(
        lambda: stage(merged[0], store, "daily-mart"), lambda: stage(merged[1], store, "payment-mart")
    )
    _overwrite_marts(store, daily, payment)
    for path in (daily_path, payment_path):
        files.delete_own(spark, path)


def check_store(spark: SparkSession, store: Store, build: bool = True, days=None) -> DataFrame:
    """Check staging; if it passes, rebuild both marts and check them.

    With ``build`` the staging checks ride on the one staging scan that also
    produces the marts' per (date, payment type) totals: the not-null counts
    are observed while those totals are staged. The marts are written only
    when every staging check reports 0. Returns the quality report.

    ``days`` limits the staging checks and the mart rebuild to those dates
    (the ones a merge rewrote), so a daily run reads a few partitions instead
    of all of staging; the marts, one row per day, are still checked whole.
    Dates that earlier merges changed without rebuilding the marts are added.
    """
    if not build:
        return quality.quality_report(tables.read_table(spark, store.root, "staging"), lambda: _read_marts(spark, store))
    staging = tables.read_table(spark, store.root, "staging")
    days = days if days is None else _with_stale(spark, store, days)
    if days is not None:
        staging = staging.where(F.col("trip_date").isin(sorted(days)))
    obs = Observation(f"staging-checks-{uuid.uuid4().hex}")
    checked = staging.observe(
        obs, *[F.count_if(F.col(c).isNull()).alias(c) for _, c, _ in quality.STAGING_CHECKS]
    )
    totals, totals_path = stage(marts.day_payment_totals(checked), store, "mart-totals")
    counts = _metrics(obs)
    if counts is None:
        counts = staging.agg(*[F.count_if(F.col(c).isNull()).alias(c) for _, c, _ in quality.STAGING_CHECKS]).first().asDict()
    rows = [(t, c, k, int(counts.get(c) or 0)) for (t, c, k) in quality.STAGING_CHECKS]
    if not quality.failed(rows):
        if days is None:
            # the staged totals hold all that the marts will, so both are checked while they are written
            fresh = {"daily_mart": marts.daily_from_totals(totals), "payment_mart": marts.payment_from_totals(totals)}
            _, found = concurrently(lambda: _write_marts(store, totals), lambda: quality.run_checks(fresh, quality.MART_CHECKS))
        else:
            _replace_marts(spark, store, totals, sorted(days))
            found = quality.run_checks(dict(zip(("daily_mart", "payment_mart"), _read_marts(spark, store))), quality.MART_CHECKS)
        _write_area_mart(spark, store, days if days is None else sorted(days))
        files.write_note(spark, store.stale_marts, "")
        rows += found
    files.delete_own(spark, totals_path)
    return quality.report_frame(spark, rows)


# -- whole runs ---------------------------------------------------------------


def run_day(
    spark: SparkSession,
    source: DataFrame,
    store: Store,
    run_date: dt.date | str,
    as_of: dt.date | str | None = None,
    id_column: str = "trip_id",
    mode: str = "replace",
    lookback_days: int = LOOKBACK_DAYS,
    touched_only: bool = True,
) -> DataFrame:
    """One scheduled day, end to end; returns the quality report.

    Creates raw if absent, loads the day (replacing it by default, so a
    retry after any failed step ends as one clean run), exports it to the
    lake, refreshes staging (``as_of`` defaults to the run date), checks
    staging, and only if that passes rebuilds and checks both marts. An
    ambiguous merge raises before staging is written.

    The checks and the mart rebuild cover the dates that the merge rewrote and
    those that earlier runs left with stale marts (see :func:`check_store`), so a
    run reads as much as it changes, however large staging is. With
    ``touched_only=False`` they cover all of staging.
    """
    day = dates.parse_day(run_date)
    as_of = dates.parse_day(as_of) if as_of is not None else day
    ingest_day(spark, source, store, day, id_column, mode)
    return _finish_day(spark, store, day, as_of, lookback_days, touched_only)


def _finish_day(
    spark: SparkSession, store: Store, day: dt.date, as_of: dt.date, lookback_days: int = LOOKBACK_DAYS, touched_only: bool = True, ahead: Callable[[], None] | None = None
) -> DataFrame:
    """What a daily run does once its day is in raw; returns the quality report.

    ``ahead`` loads the next day into raw while this one's marts are built from staging, which don't read raw.
    """
    _, touched = concurrently(
        lambda: export_day(spark, store, day),
        lambda: refresh_staging(spark, store, as_of, lookback_days),
    )
    return concurrently(lambda: check_store(spark, store, days=touched if touched_only else None), *([ahead] if ahead else []))[0]


def run_days(
    spark: SparkSession, source: DataFrame, store: Store, days: Iterable[dt.date | str], touched_only: bool = True
) -> list[DataFrame]:
    """The daily runs of several days, one after the other, each with its own date as ``as_of``.

    Ends as calling :func:`run_day` for each day does, and returns their quality
    reports. While one day's marts are built from staging, the next day is
    already loaded into raw, which that build doesn't read. ``touched_only`` is
    that of :func:`run_day`.
    """

    def ingest(day: dt.date) -> None:
        ingest_day(spark, source, store, day, mode="replace")

    days = [dates.parse_day(d) for d in days]
    reports = []
    for i, day in enumerate(days):
        if i == 0:
            ingest(day)
        ahead = [lambda d=d: ingest(d) for d in days[i + 1 : i + 2]]
        reports.append(_finish_day(spark, store, day, day, touched_only=touched_only, ahead=ahead[0] if ahead else None))
    return reports


def reload_raw_days(spark: SparkSession, source: DataFrame, store: Store, days: list[dt.date], id_column: str = "trip_id") -> None:
    """Replace days of raw with the source's trips, in one scan; days without trips are cleared."""
    finish_open_swap(spark, store)
    tables.create_raw_table(spark, store.raw)
    rows = transforms.to_raw(transforms.on_days(source, days), id_column, tables.area_columns(spark, store))
    rows = rows.withColumn("trip_date", dates.utc_date("trip_start_timestamp"))
    tables.replace_partitions(rows, store.raw, schema.RAW_STORED, days)


def backfill(
    spark: SparkSession,
    source: DataFrame,
    store: Store,
    days: Iterable[dt.date | str],
    id_column: str = "trip_id",
) -> DataFrame:
    """Reload chosen days into raw and the lake, then rebuild staging and the marts.

    All chosen days are read from the source in one filtered scan and
    replaced in raw by one dynamic overwrite (days without trips are
    cleared); their lake folders are rewritten in one more job. Staging is
    then fully rebuilt, so late rows are recovered. Re-running after a stop
    gives the same result. Returns the quality report.
    """
    days = sorted({dates.parse_day(d) for d in days})
    reload_raw_days(spark, source, store, days, id_column)
    concurrently(lambda: export_days(spark, store, days), lambda: full_refresh(spark, store))
    return check_store(spark, store)


def layer_counts(spark: SparkSession, store: Store, with_lake: bool = False) -> DataFrame:
    """Trips per layer and date: rows of raw and staging (and lake), and
    ``trips_cnt`` summed in the marts. Each layer is reduced per date before
    the union, so only one row per (layer, date) leaves each scan."""

    def count_rows(df: DataFrame, layer: str, date_col: str = "trip_date") -> DataFrame:
        return df.groupBy(F.col(date_col).alias("trip_date")).agg(F.count(F.lit(1)).alias("trips_cnt")).select(
            F.lit(layer).alias("layer"), "trip_date", F.col("trips_cnt").cast(T.LongType())
        )

    def sum_counts(df: DataFrame, layer: str) -> DataFrame:
        return df.groupBy("trip_date").agg(F.sum("trips_cnt").alias("trips_cnt")).select(
            F.lit(layer).alias("layer"), "trip_date", F.col("trips_cnt").cast(T.LongType())
        )

    parts = [count_rows(tables.read_raw(spark, store), "raw")]
    if with_lake:
        parts.append(count_rows(tables.read_lake(spark, store.lake), "lake", "date"))
    parts += [
        count_rows(tables.read_table(spark, store.root, "staging"), "staging"),
        sum_counts(tables.read_table(spark, store.root, "daily_mart"), "daily_mart"),
        sum_counts(tables.read_table(spark, store.root, "payment_mart"), "payment_mart"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def verify_layers(spark: SparkSession, store: Store) -> DataFrame:
    """Confirm data reached every layer: trips per layer and date."""
    return layer_counts(spark, store)


def load_all(spark: SparkSession, source: DataFrame, store: Store, id_column: str = "trip_id") -> None:
    """Fill an empty raw table with every source trip that has a start time,
    stored by UTC start date: the state daily ingests of every day leave."""
    finish_open_swap(spark, store)
    rows = transforms.with_start_time(transforms.to_raw(source, id_column, tables.area_columns(spark, store)))
    rows = rows.withColumn("trip_date", dates.utc_date("trip_start_timestamp"))
    tables.write_table(rows, store.raw, "trip_date", mode="overwrite")


def first_load(spark: SparkSession, source: DataFrame, store: Store, id_column: str = "trip_id") -> DataFrame:
    """Fill a new store with all days of a source: raw, the lake, staging and both marts. Returns the quality report."""
    load_all(spark, source, store, id_column)
    snapshots = tables.read_raw(spark, store).withColumnRenamed("trip_date", "date")
    concurrently(lambda: tables.write_table(snapshots, store.lake, "date", placed=files.well_filled(spark, store.raw)), lambda: full_refresh(spark, store))
    return check_store(spark, store)


def requested_days(requests: DataFrame, action: str) -> list[dt.date]:
    """Distinct run dates of requests with ``action`` whose text is exactly a
    real ``YYYY-MM-DD`` day; other text is skipped."""
    days = (
        requests.where(F.col("action") == F.lit(action))
        .select(dates.strict_iso_date("run_date").alias("d"))
        .where(F.col("d").isNotNull())
        .distinct()
        .collect()
    )
    return sorted(r.d for r in days)


REPLAY_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]
)


def replay_requests(
    spark: SparkSession,
    source: DataFrame,
    store: Store,
    requests: DataFrame,
    id_column: str = "trip_id",
) -> DataFrame:
    """Process load requests in the order they were made.

    ``daily`` runs one day (``mode`` replace or append; ``as_of`` defaults to
    the run date), ``backfill`` reloads its day, and ``full_refresh``
    rebuilds staging from raw. Consecutive backfill requests are served by
    one backfill pass, and while one daily request's marts are built, the day of a
    daily request right after it is loaded into raw. A request whose dates are not real ``YYYY-MM-DD`` days
    is skipped; a run that fails (an ambiguous merge after a doubled day) is
    recorded and the replay goes on, as a scheduler would. The requests are
    a small control table, so they are read to the driver; trips never are.
    Returns one status row per request.
    """
    reqs = requests.select(
        "request_id",
        "action",
        "mode",
        dates.strict_iso_date("run_date").alias("run_day"),
        dates.strict_iso_date("as_of").alias("as_of_day"),
        "run_date",
        "requested_at",
    ).orderBy("requested_at", "request_id").collect()
    out: list[tuple] = []
    pending: list = []

    def flush_backfills():
        if not pending:
            return
        days = [r.run_day for r in pending]
        try:
            report = backfill(spark, source, store, days, id_column).collect()
            status, detail = ("done", "") if not any(x.failures for x in report) else ("checks_failed", _failed(report))
        except AmbiguousMergeError as e:
            status, detail = "failed", str(e)
        out.extend((r.request_id, r.action, r.mode, r.run_day, r.as_of_day, status, detail) for r in pending)
        pending.clear()

    def load_day(r):
        ingest_day(spark, source, store, r.run_day, id_column, r.mode)
        loaded.add(r.request_id)

    loaded: set[int] = set()
    for r, following in zip(reqs, [*reqs[1:], None]):
        if r.action == "backfill":
            if r.run_day is None:
                out.append((r.request_id, r.action, r.mode, None, r.as_of_day, "skipped", f"unreadable run_date {r.run_date!r}"))
            else:
                pending.append(r)
            continue
        flush_backfills()
        try:
            if r.action == "daily":
                if r.run_day is None:
                    out.append((r.request_id, r.action, r.mode, None, r.as_of_day, "skipped", f"unreadable run_date {r.run_date!r}"))
                    continue
                if r.request_id not in loaded:
                    load_day(r)
                next_day = following is not None and following.action == "daily" and following.run_day is not None
                ahead = (lambda: load_day(following)) if next_day else None
                report = _finish_day(spark, store, r.run_day, r.as_of_day or r.run_day, ahead=ahead).collect()
            elif r.action == "full_refresh":
                tables.create_raw_table(spark, store.raw)
                full_refresh(spark, store)
                report = check_store(spark, store).collect()
            else:
                out.append((r.request_id, r.action, r.mode, r.run_day, r.as_of_day, "skipped", "unknown action"))
                continue
            status, detail = ("done", "") if not any(x.failures for x in report) else ("checks_failed", _failed(report))
        except AmbiguousMergeError as e:
            status, detail = "failed", str(e)
        out.append((r.request_id, r.action, r.mode, r.run_day, r.as_of_day, status, detail))
    flush_backfills()
    return spark.createDataFrame(out, REPLAY_SCHEMA)


def _failed(report) -> str:
    return "; ".join(f"{x.table_name}.{x.column_name} {x.check_name}: {x.failures}" for x in report if x.failures)


# -- landed feed --------------------------------------------------------------


def quarantine(bad: DataFrame, store: Store) -> None:
    """Keep invalid feed lines aside, each as often as it was sent.

    Only lines that quarantine doesn't hold yet are added, in a folder of this
    run. So a retried run, or one that takes in a file again, adds nothing twice,
    and a file that arrives in parts keeps the lines of all its parts. Lines are
    the same if all fields are, file name and arrival included.
    """
    spark = bad.sparkSession
    bad, path = stage(bad.select(*schema.QUARANTINE.names), store, "quarantine")
    micros = F.unix_micros("received_at")
    n, first, last = bad.agg(F.count(F.lit(1)), F.min(micros), F.max(micros)).first()
    if n:
        # older and newer arrivals can't hold the same lines, so their files are skipped
        arrived = F.col("received_at")
        around = arrived.between(F.timestamp_micros(F.lit(first).cast("long")), F.timestamp_micros(F.lit(last).cast("long")))
        known = tables.read_table(spark, store.root, "quarantine").where(arrived.isNull() | around)
        bad.exceptAll(known).write.parquet(f"{store.quarantine}/run={uuid.uuid4().hex[:16]}")
    files.delete_own(spark, path)


def ingest_feed(spark: SparkSession, feed: DataFrame, store: Store) -> None:
    """Validate landed feed lines; append valid ones to raw, quarantine the rest.

    Valid lines are typed into raw rows and appended by UTC start date,
    repeats kept (raw is an append log). Invalid lines go to the quarantine
    table exactly as sent, with their file name and the reason. Every input
    line lands in exactly one of the two.
    """
    finish_open_swap(spark, store)
    tables.create_raw_table(spark, store.raw)
    validated = feed_ops.validate(feed)
    valid = validated.where(F.col("reason").isNull()).select(
        *schema.RAW.names, dates.utc_date("trip_start_timestamp").alias("trip_date")
    )
    tables.write_table(valid, store.raw, "trip_date", mode="append")
    quarantine(validated.where(F.col("reason").isNotNull()).select("line.*", "reason"), store)


def merge_feed(spark: SparkSession, feed: DataFrame, store: Store) -> set[dt.date]:
    """Upsert the feed's current trip versions into staging on ``trip_id``.

    Invalid lines are quarantined, never merged. Each trip takes its version
    from the latest arrival at which its lines agree; a corrected start moves
    the trip to its new date and a date whose rows all moved away is cleared.
    Returns the rewritten dates.
    """
    quarantine(feed_ops.quarantined(feed), store)
    return merge_lines(spark, feed, store)


def merge_lines(spark: SparkSession, feed: DataFrame, store: Store) -> set[dt.date]:
    """The merge of :func:`merge_feed`, leaving invalid lines out.

    What the lines say of each trip and arrival is kept in a log of the store,
    and versions are picked from the log and the new lines together. So the
    result doesn't depend on the order of files or on how they are grouped. If
    new lines contradict the only version that a trip had, it returns to its raw
    row, or, if raw has none, to the row that staging held before its first version;
    a trip that only the feed had leaves staging. The log grows after the merge, so
    a stopped merge can be repeated.
    """
    return _merge_arrivals(spark, feed_ops.arrival_versions(feed_ops.valid_rows(feed, keep_arrival=True)), store)


def hold_lines(feed: DataFrame, store: Store) -> str:
    """Keep what valid lines say of each trip and arrival for :func:`merge_held`; returns the folder made for it."""
    path = f"{store.feed_waiting}/{uuid.uuid4().hex}"
    held = feed_ops.arrival_versions(feed_ops.valid_rows(feed, keep_arrival=True))
    held.write.options(**files.MARKED, **files.COMPACT).parquet(path)
    return path


def merge_held(spark: SparkSession, store: Store, own: Iterable[str] = ()) -> set[dt.date]:
    """Merge all held lines into staging at once, those of a stopped run too.

    The result is that of :func:`merge_lines` for each lot, but each date is rewritten only
    once. A repeated merge changes nothing. The folders in ``own``, made by this run, are removed. Returns the rewritten dates.
    """
    taken = set(json.loads(files.read_note(spark, store.feed_taken) or "[]"))
    lots = files.list_dirs(spark, store.feed_waiting)
    waiting = [f"{store.feed_waiting}/{lot}" for lot in lots if lot not in taken and files.has_table(spark, f"{store.feed_waiting}/{lot}")]
    if not waiting:
        return set()
    touched = _merge_arrivals(spark, feed_ops.joined_arrivals(spark.read.schema(schema.FEED_ARRIVALS).parquet(*waiting)), store)
    files.write_note(spark, store.feed_taken, json.dumps(lots))
    for path in own:
        files.delete_own(spark, path)
    return touched


def _merge_arrivals(spark: SparkSession, fresh: DataFrame, store: Store) -> set[dt.date]:
    """The merge of :func:`merge_lines`, given what the lines say of each trip and arrival."""
    finish_open_swap(spark, store)
    fresh, fresh_path = stage(fresh, store, "feed-arrivals")
    scratch, withdrawn = [fresh_path], None
    if files.has_table(spark, store.feed_arrivals):
        log = tables.read_path(spark, store.feed_arrivals, schema.FEED_ARRIVALS)
        most = fresh.count()
        known = feed_ops.joined_arrivals(rows_of(log, fresh, most))
        versions = feed_ops.current_versions(feed_ops.joined_arrivals(known.unionByName(fresh)))
        dropped = feed_ops.current_versions(known).select("trip_id").join(key_list(versions.select("trip_id"), most), "trip_id", "left_anti")
        withdrawn, withdrawn_path = stage(dropped, store, "feed-withdrawn")
        scratch.append(withdrawn_path)
    else:
        versions = feed_ops.current_versions(fresh)
    versions = versions.select(*schema.STAGING.names)
    originals = tables.read_path(spark, store.feed_originals, schema.FEED_ORIGINALS)
    # by the size of its well packed files, Spark would take a long list of ids for a small one and send it to every executor
    known_trips = originals.select("trip_id").hint("merge")
    first_time, first_path = stage(versions.select("trip_id").join(known_trips, "trip_id", "left_anti"), store, "feed-first")
    scratch.append(first_path)
    if withdrawn is not None and not withdrawn.isEmpty():
        in_raw = staging_from_raw(tables.read_raw(spark, store)).join(withdrawn, "trip_id", "left_semi").dropDuplicates(["trip_id"])
        kept = originals.join(withdrawn, "trip_id", "left_semi").join(in_raw, "trip_id", "left_anti").where("original is not null")
        versions = versions.unionByName(in_raw.select(*schema.STAGING.names)).unionByName(kept.select("original.*"))
    touched = merge_into_staging(spark, store, versions, removed=withdrawn, first_time=first_time)
    fresh.write.options(**files.MARKED, **files.COMPACT).mode("append").parquet(store.feed_arrivals)
    for path in scratch:
        files.delete_own(spark, path)
    if len(tables.read_path(spark, store.feed_arrivals, schema.FEED_ARRIVALS).inputFiles()) > FEED_LOG_FILES:
        compact_feed_log(spark, store)
    return touched


def compact_feed_log(spark: SparkSession, store: Store) -> None:
    """Rewrite the log of feed versions into few files, with one row for each trip and arrival.

    Frequent small merges, as of a stream, leave a small file or more each, which every later merge has to open.
    The new log is complete in scratch before the old one goes; the next job finishes a stopped swap.
    """
    finish_open_swap(spark, store)
    log = tables.read_path(spark, store.feed_arrivals, schema.FEED_ARRIVALS)
    _, path = stage(feed_ops.joined_arrivals(log), store, "feed-log")
    files.write_note(spark, store.open_swap, json.dumps({"path": path, "days": [], "layer": FEED_LOG}))
    _swap(spark, store, path, [], FEED_LOG)
    files.delete_own(spark, path)


def with_arrivals(spark: SparkSession, store: Store) -> DataFrame:
    """Staging with ``received_at``: when the feed sent the version that a trip has; NULL if it isn't from the feed."""
    log = tables.read_path(spark, store.feed_arrivals, schema.FEED_ARRIVALS)
    held = feed_ops.current_versions(feed_ops.joined_arrivals(log)).select("trip_id", "received_at")
    return tables.read_table(spark, store.root, "staging").join(held, "trip_id", "left").select(*schema.STAGING.names, "received_at")
