"""Stored tables: a source, the layer tables of a store, and the lake.

Layer tables are Parquet folders partitioned by ``trip_date`` (one folder per
day). They are always read with their declared schema, so a table that
exists but holds no rows reads as zero rows instead of failing schema
inference, and ``trip_date`` keeps its declared position although Spark
returns partition columns last.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

from tripmart import schema
from tripmart.functions import dates
from tripmart.operators.transforms import select_source
from tripmart.sources import files


def read_source(spark: SparkSession, location: str, format: str = "parquet", id_column: str = "trip_id", areas: Iterable[str] = ()) -> DataFrame:
    """The twelve trip columns of a source table, and those named in ``areas``, with the source's own types.

    ``location`` is a path (read with ``format``) or, with ``format='table'``,
    a catalog table name. ``id_column`` is the column that identifies a trip.
    Extra columns are ignored; a missing one is an error.
    """
    df = spark.table(location) if format == "table" else spark.read.format(format).load(location)
    return select_source(df, id_column, tuple(areas))


@dataclass(frozen=True)
class Store:
    """Locations of the layer tables under one root folder."""

    root: str

    def path(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    @property
    def raw(self) -> str:
        return self.path("raw")

    @property
    def staging(self) -> str:
        return self.path("staging")

    @property
    def daily_mart(self) -> str:
        return self.path("daily_mart")

    @property
    def payment_mart(self) -> str:
        return self.path("payment_mart")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def lake(self) -> str:
        return self.path("lake")

    @property
    def feed_arrivals(self) -> str:
        """Log of the trip versions that feed merges have seen."""
        return self.path("feed_arrivals")

    @property
    def feed_originals(self) -> str:
        """What staging held of each trip before a feed merge first gave it a version."""
        return self.path("feed_originals")

    @property
    def feed_waiting(self) -> str:
        """Trip versions of landed lines that wait for their merge into staging, one folder for each lot."""
        return self.path("feed_waiting")

    @property
    def feed_taken(self) -> str:
        """Note of the lots in ``feed_waiting`` that staging has, but that are still there."""
        return self.path("_feed_taken")

    @property
    def late_days(self) -> str:
        """Note of dates that gained late trips in raw but not yet in the other layers."""
        return self.path("_late_days")

    @property
    def area_mart(self) -> str:
        return self.path("area_mart")

    @property
    def areas(self) -> str:
        """Note that raw and staging of this store have areas."""
        return self.path("_areas")

    @property
    def open_swap(self) -> str:
        """Note of rebuilt dates on their way into staging or raw."""
        return self.path("_open_swap")

    @property
    def stale_marts(self) -> str:
        """Note of dates whose staging rows changed after the marts were built."""
        return self.path("_stale_marts")

    @property
    def single_keys(self) -> str:
        """Note of whether a key repeats in staging."""
        return self.path("_single_keys")

    def scratch(self, purpose: str) -> str:
        return self.path(f"_scratch/{purpose}-{uuid.uuid4().hex[:12]}")


def area_columns(spark: SparkSession, store: Store) -> tuple[str, ...]:
    """The area columns that a store's raw and staging have: both or none."""
    return schema.AREA_COLUMNS if files.exists(spark, store.areas) else ()


def layer_schema(spark: SparkSession, store: Store, layer: str) -> T.StructType:
    """A layer's schema in this store, with areas if it has them."""
    if layer in schema.WITH_AREAS and area_columns(spark, store):
        return schema.WITH_AREAS[layer]
    return schema.LAYERS[layer][0]


def read_table(spark: SparkSession, root: str, layer: str, name: str | None = None) -> DataFrame:
    """Read a stored layer table with its declared schema and column order.

    ``layer`` is one of ``raw``, ``staging``, ``daily_mart``, ``payment_mart``,
    ``area_mart`` or ``quarantine``; ``name`` overrides the folder name under ``root``.
    """
    path = f"{root.rstrip('/')}/{name or layer}"
    return read_path(spark, path, layer_schema(spark, Store(root), layer))


def read_path(spark: SparkSession, path: str, table_schema) -> DataFrame:
    """Read a Parquet table folder with a given schema, keeping its column order."""
    if not files.exists(spark, path):
        return spark.createDataFrame([], table_schema)
    return spark.read.schema(table_schema).parquet(path).select(*table_schema.names)


def read_raw(spark: SparkSession, store: Store) -> DataFrame:
    """Raw rows with their stored ``trip_date`` partition column."""
    return read_table(spark, store.root, "raw")


def read_partition(spark: SparkSession, path: str, day: dt.date | str) -> DataFrame:
    """Exactly one day of a date-partitioned raw table, without the partition column.

    Only that day's folder is listed and read.
    """
    day = dates.parse_day(day)
    return read_from(spark, path, day).where(F.col("trip_date") == F.lit(day)).select(*schema.RAW.names)


def read_from(spark: SparkSession, path: str, start: dt.date, table_schema: T.StructType = schema.RAW_STORED) -> DataFrame:
    """Rows of a date-partitioned raw table from ``start`` on.

    Earlier day folders aren't even listed, so a daily run costs the same
    however many days the table holds.
    """
    first = f"trip_date={start.isoformat()}"
    folders = [f"{path.rstrip('/')}/{d}" for d in files.list_dirs(spark, path) if first <= d < "trip_date=_"]
    if not folders:
        return spark.createDataFrame([], table_schema)
    read = spark.read.schema(table_schema).option("basePath", path).parquet(*folders)
    return read.where(F.col("trip_date") >= F.lit(start)).select(*table_schema.names)


def create_raw_table(spark: SparkSession, path: str) -> bool:
    """Create the empty typed raw table unless one exists. Returns True if created.

    An existing table is left untouched, whatever it holds.
    """
    if files.has_table(spark, path):
        return False
    spark.createDataFrame([], schema.RAW_STORED).write.options(**files.MARKED).mode("ignore").partitionBy("trip_date").parquet(path)
    return True


def gather(loose: DataFrame | None, placed: DataFrame | None, partition_by: str = "trip_date") -> DataFrame:
    """Rows in any order and rows read from a table with one folder per date, ready for a write by date.

    Only the first are shuffled. The others already lie by date, so writing them as they are read gives no more files than they came from.
    """
    if loose is None:
        return placed
    loose = loose.hint("rebalance", partition_by)
    return loose if placed is None else loose.unionByName(placed)


def _layout(df: DataFrame, partition_by: str | None, cluster_by: Iterable[str] = (), placed: bool = False) -> DataFrame:
    """Arrange rows for a partitioned write.

    ``rebalance`` lets adaptive execution split a large day over several
    tasks and merge small days, instead of a plain hash repartition that
    would send a whole day to one task. Sorting within partitions by the
    partition column and then the cluster columns keeps equal categories
    together in each file; the writer keeps that order. Rows that are ``placed``
    (see :func:`gather`) are sorted but not shuffled.
    """
    cluster_by = list(cluster_by)
    if partition_by and not placed:
        df = df.hint("rebalance", partition_by)
    if partition_by or cluster_by:
        df = df.sortWithinPartitions(*([partition_by] if partition_by else []), *cluster_by)
    return df


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = "trip_date",
    cluster_by: Iterable[str] = (),
    mode: str = "overwrite",
    dynamic: bool = False,
    placed: bool = False,
) -> None:
    """Write a layer table, one folder per ``partition_by`` value.

    ``mode='overwrite'`` replaces the whole table unless ``dynamic`` is set,
    in which case only the partitions present in ``df`` are replaced.
    ``placed`` says that the rows already lie by date (see :func:`gather`).
    """
    _write(_layout(df, partition_by, cluster_by, placed), path, partition_by, mode, dynamic)


def _write(df: DataFrame, path: str, partition_by: str | None, mode: str, dynamic: bool) -> None:
    writer = df.write.options(**files.MARKED, **files.COMPACT).mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def materialize_table(
    df: DataFrame, path: str, partition_by: str | None = "trip_date", cluster_by: Iterable[str] = (), placed: bool = False
) -> None:
    """Replace a whole table with a query result; never appends."""
    write_table(df, path, partition_by, cluster_by, mode="overwrite", dynamic=False, placed=placed)


def clear_partitions(spark: SparkSession, path: str, table_schema, days: Iterable[dt.date], partition_by: str = "trip_date") -> None:
    """Overwrite the given day partitions of a table with no rows.

    A dynamic overwrite only replaces partitions that receive rows, so a day
    whose rows all went away must be overwritten explicitly. The day folder
    then holds one empty data file and reads as zero rows. These small jobs run
    side by side.
    """
    empty = spark.createDataFrame([], T.StructType([f for f in table_schema.fields if f.name != partition_by]))
    folders = sorted({f"{path.rstrip('/')}/{partition_by}={dates.parse_day(day).isoformat()}" for day in days})
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(lambda folder: empty.write.mode("overwrite").parquet(folder), folders))


def replace_partitions(
    df: DataFrame,
    path: str,
    table_schema,
    days: Iterable[dt.date],
    partition_by: str = "trip_date",
    cluster_by: Iterable[str] = (),
    placed: bool = False,
) -> set[dt.date]:
    """Replace exactly the given days of a date-partitioned table with ``df``.

    Days present in ``df`` are replaced by one dynamic-overwrite job, which
    also observes the set of days it wrote (a list of dates, never rows).
    Requested days that received no rows are then cleared. ``df`` must only
    hold rows of the given days and must not read the table itself (stage it
    first when it does). ``placed`` says that its rows already lie by date (see
    :func:`gather`). Returns the days that received rows.
    """
    spark = df.sparkSession
    days = {dates.parse_day(d) for d in days}
    if not files.has_table(spark, path):
        spark.createDataFrame([], table_schema).write.options(**files.MARKED).mode("ignore").partitionBy(partition_by).parquet(path)
    obs = Observation(f"written-{uuid.uuid4().hex}")
    # Observed after the layout, right below the write: that node survives
    # even when adaptive execution finds the input empty and prunes it.
    laid_out = _layout(df, partition_by, cluster_by, placed).observe(obs, F.collect_set(partition_by).alias("days"))
    _write(laid_out, path, partition_by, "overwrite", True)
    written = set(obs.get.get("days") or [])
    extra = written - days
    if extra:
        raise ValueError(f"rows for days outside the requested set: {sorted(extra)[:5]}")
    missing = days - written
    if missing:
        clear_partitions(spark, path, table_schema, missing, partition_by)
    return written


def export_partition(raw: DataFrame, lake_path: str, day: dt.date | str) -> str:
    """Snapshot one day of raw as Parquet part files under ``date=YYYY-MM-DD``.

    The folder is overwritten, so a second export replaces and never adds.
    Returns the folder written.
    """
    day = dates.parse_day(day)
    folder = f"{lake_path.rstrip('/')}/date={day.isoformat()}"
    raw.select(*schema.RAW.names).write.options(**files.COMPACT).mode("overwrite").parquet(folder)
    return folder


def read_lake_day(spark: SparkSession, lake_path: str, day: dt.date | str) -> DataFrame:
    """Rows of one lake folder, with the twelve raw columns."""
    day = dates.parse_day(day)
    return read_path(spark, f"{lake_path.rstrip('/')}/date={day.isoformat()}", schema.RAW)


def lake_days(spark: SparkSession, lake_path: str) -> list[dt.date]:
    """Dates of the lake's complete folders."""
    folders = [d for d in files.list_dirs(spark, lake_path) if d.startswith("date=") and files.has_data(spark, f"{lake_path.rstrip('/')}/{d}")]
    return [dates.parse_day(d.removeprefix("date=")) for d in folders]


def read_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """All lake folders at once, with their ``date`` as a column."""
    s = T.StructType([*schema.RAW.fields, T.StructField("date", T.DateType())])
    return read_path(spark, lake_path, s)
