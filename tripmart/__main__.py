"""Command line for the batch jobs.

    python -m tripmart load        --source PATH --store PATH
    python -m tripmart run-day     --source PATH --store PATH --date YYYY-MM-DD [--as-of D] [--mode replace|append]
    python -m tripmart backfill    --source PATH --store PATH --date D [--date D ...]
    python -m tripmart full-refresh --store PATH
    python -m tripmart ingest-feed --feed PATH --store PATH
    python -m tripmart merge-feed  --feed PATH --store PATH
    python -m tripmart replay      --source PATH --store PATH --requests PATH
    python -m tripmart repair      --store PATH
    python -m tripmart restore     --source PATH --store PATH
    python -m tripmart add-areas   --source PATH --store PATH
    python -m tripmart verify      --store PATH
    python -m tripmart reports     --store PATH
    python -m tripmart trend       --store PATH [--between D D]
    python -m tripmart payments    --store PATH [--between D D]

Sources are Parquet paths, or catalog tables with ``--format table``; other
formats that Spark reads can be named too. ``--id-column`` names the column that
fills the trip key. ``load`` fills a new store with all days of the source, ``repair``
rebuilds dates where staging fell behind raw, and ``restore`` recovers lost tables from
the lake. ``add-areas`` adds the pick-up and drop-off areas to a store and prints trips
per day and area. ``reports`` prints both reports over all days; ``trend`` prints trips per day and
``payments`` trips per payment type, both from the stored marts. Every other job
writes its tables under the store path and prints its report.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tripmart import schema
from tripmart.operators import reports
from tripmart.plans import areas, jobs, repair
from tripmart.sources.tables import Store, area_columns, read_source, read_table


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="tripmart", description="Taxi trip batch jobs on Spark")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("load", "run-day", "backfill", "full-refresh", "ingest-feed", "merge-feed", "replay", "repair", "restore", "add-areas", "verify", "reports", "trend", "payments"):
        c = sub.add_parser(name)
        c.add_argument("--store", required=True)
        if name in ("load", "run-day", "backfill", "replay", "restore", "add-areas"):
            c.add_argument("--source", required=True)
            c.add_argument("--format", default="parquet")
            c.add_argument("--id-column", default="trip_id")
        if name in ("ingest-feed", "merge-feed"):
            c.add_argument("--feed", required=True)
        if name == "run-day":
            c.add_argument("--date", required=True)
            c.add_argument("--as-of")
            c.add_argument("--mode", default="replace", choices=["replace", "append"])
        if name == "backfill":
            c.add_argument("--date", action="append", required=True)
        if name == "replay":
            c.add_argument("--requests", required=True)
        if name in ("trend", "payments"):
            c.add_argument("--between", nargs=2, metavar=("START", "END"), default=(None, None))
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"tripmart {args.command}").getOrCreate()
    store = Store(args.store)
    wanted = schema.AREA_COLUMNS if args.command == "add-areas" else area_columns(spark, store)
    source = read_source(spark, args.source, args.format, args.id_column, wanted) if "source" in args else None
    out = None
    if args.command == "load":
        out = jobs.first_load(spark, source, store, args.id_column)
    elif args.command == "run-day":
        out = jobs.run_day(spark, source, store, args.date, args.as_of, args.id_column, args.mode)
    elif args.command == "backfill":
        out = jobs.backfill(spark, source, store, args.date, args.id_column)
    elif args.command == "full-refresh":
        jobs.full_refresh(spark, store)
        out = jobs.check_store(spark, store)
    elif args.command == "ingest-feed":
        jobs.ingest_feed(spark, spark.read.schema(schema.FEED).parquet(args.feed), store)
    elif args.command == "merge-feed":
        jobs.merge_feed(spark, spark.read.schema(schema.FEED).parquet(args.feed), store)
        out = jobs.check_store(spark, store)
    elif args.command == "replay":
        requests = spark.read.parquet(args.requests)
        out = jobs.replay_requests(spark, source, store, requests, args.id_column)
    elif args.command == "repair":
        out = repair.repair_stale_dates(spark, store).orderBy("trip_date")
    elif args.command == "restore":
        out = repair.restore_from_lake(spark, source, store, args.id_column).orderBy("trip_date")
    elif args.command == "add-areas":
        out = areas.add_areas(spark, source, store, args.id_column).orderBy("trip_date", "area")
    elif args.command == "reports":
        out = reports.both_reports(read_table(spark, store.root, "daily_mart"), read_table(spark, store.root, "payment_mart"))
    elif args.command == "verify":
        out = jobs.verify_layers(spark, store).orderBy("layer", "trip_date")
    elif args.command == "trend":
        out = reports.daily_trend(read_table(spark, store.root, "daily_mart"), *args.between)
    elif args.command == "payments":
        out = reports.payment_distribution(read_table(spark, store.root, "payment_mart"), *args.between)
    if out is not None:
        out.show(out.count(), truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
