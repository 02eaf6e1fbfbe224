"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.sources import files


def checkpointed(table: DataFrame) -> DataFrame:
    """Writes a table to the shared checkpoint folder, so that lost executors never lose it."""
    context, folder = table.sparkSession.sparkContext, files.work_root(table.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return table.checkpoint()


def written(table: DataFrame, purpose: str) -> DataFrame:
    """Writes a table as Parquet under the shared folder, and reads it again."""
    path = files.fresh_folder(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)
