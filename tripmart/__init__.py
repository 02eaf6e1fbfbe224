"""Batch analytics for taxi trips on Spark.

Loads daily slices of a trip source into a typed raw layer, snapshots them
to a Parquet lake, keeps a cleaned staging table current with keyed merges,
checks data quality, and builds daily and payment-type marts with trend,
distribution and top-k reports on top.
"""
