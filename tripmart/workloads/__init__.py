"""Ready-to-run jobs over a folder of input tables.

Each function takes ``(spark, data_dir)``: ``data_dir`` holds the input
tables as ``<name>.parquet`` (``taxi_trips``, ``trip_feed``,
``load_requests``). Functions that need a store create a fresh one under the
session's shared work folder (``spark.checkpoint.dir``). Where the result
can be stated in SQL, a ``*_SQL`` constant beside the function gives it for
DuckDB over the same tables, as an independent check.
"""
