"""Keyed merge (upsert) with standard SQL MERGE rules.

* a matched target row takes every batch value (it may move to another date);
* an unmatched batch row is inserted, all copies if the key repeats;
* nothing is deleted; a NULL key never matches, so it is always inserted;
* a key repeated in the batch that also exists in the target is ambiguous
  and fails the merge before anything is written.

The batch is deduplicated into one row per key before it meets the target,
and the target side is pre-aggregated to (key, count), so a key that fills a
third of the target costs one row per task on each side of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T


class AmbiguousMergeError(RuntimeError):
    """A batch key occurs more than once and also exists in the target."""


class KeyFilter:
    """Tells of most keys that they aren't among a batch's, in two to three bytes for each of its keys.

    Each key sets a few bits in one of many 64-bit rows. A key that finds its bits set is
    probably in the batch (all but a few in a hundred), and any other key surely isn't. The
    rows are broadcast, so a large table is narrowed to a batch's keys without a shuffle.
    """

    KEYS_A_ROW, BITS = 8, 4

    def __init__(self, keys: DataFrame, key: str, count: int):
        self.key, self.rows = key, max(1, count // self.KEYS_A_ROW)
        slot, bits = self._place()
        self.table = keys.select(slot.alias("_slot"), bits.alias("_bits")).groupBy("_slot").agg(F.bit_or("_bits").alias("_held"))

    def _place(self) -> tuple[Column, Column]:
        """A key's row, and the bits that it sets there."""
        h = F.xxhash64(self.key)
        one = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, 6 * i).bitwiseAND(63).cast("int"))
        bits = one(0)
        for i in range(1, self.BITS):
            bits = bits.bitwiseOR(one(i))
        return F.pmod(F.shiftrightunsigned(h, 6 * self.BITS), F.lit(self.rows).cast("long")), bits

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows whose key may be in the batch, and those whose key isn't."""
        slot, bits = self._place()
        marked = df.withColumn("_slot", slot).join(F.broadcast(self.table), "_slot", "left")
        maybe = F.coalesce(F.col("_held").bitwiseAND(bits) == bits, F.lit(False))
        return marked.where(maybe).select(*df.columns), marked.where(~maybe).select(*df.columns)


def key_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    """Non-null keys with their number of rows (partial aggregation before the shuffle)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def ambiguous_keys(target: DataFrame, batch: DataFrame, key: str = "trip_id") -> DataFrame:
    """Keys repeated in the batch that also occur in the target.

    Columns: the key, ``batch_rows`` and ``target_rows``. An empty result
    means the batch can be merged without deduplication.
    """
    repeated = key_counts(batch, key, "batch_rows").where(F.col("batch_rows") > 1)
    in_target = key_counts(target.join(repeated.select(key), key, "left_semi"), key, "target_rows")
    return repeated.join(in_target, key, "inner").select(
        key, F.col("batch_rows").cast(T.LongType()), F.col("target_rows").cast(T.LongType())
    )


def check_unambiguous(target: DataFrame, batch: DataFrame, key: str = "trip_id") -> None:
    """Raise :class:`AmbiguousMergeError` if any batch key is ambiguous."""
    bad = ambiguous_keys(target, batch, key).take(3)
    if bad:
        shown = ", ".join(repr(r[key]) for r in bad)
        raise AmbiguousMergeError(f"merge on {key} is ambiguous: batch repeats keys already in the target ({shown}, ...)")


def matched_rows(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """For each key in the target: its number of rows, and what they hold in the columns that the batch lacks."""
    held = [F.min(c).alias(c) for c in target.columns if c not in batch.columns]
    return target.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_target_rows"), *held)


def merged_rows(target: DataFrame, batch: DataFrame, key: str = "trip_id") -> DataFrame:
    """The target after the merge, without the ambiguity check.

    Target rows whose key is in the batch are replaced by the batch row, once
    per replaced target row; all other target rows are kept; unmatched batch
    rows are added. Columns follow the target; those that the batch lacks keep
    the replaced row's value (the smallest, if several rows are replaced).
    """
    columns = target.columns
    batch_keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    kept = target.join(batch_keys, key, "left_anti")
    matched = matched_rows(target.join(batch_keys, key, "left_semi"), batch, key)
    incoming = (
        batch.join(matched, key, "left")
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.coalesce("_target_rows", F.lit(1)).cast(T.IntegerType()))))
        .select(*columns)
    )
    return kept.select(*columns).unionByName(incoming)


def upsert(target: DataFrame, batch: DataFrame, key: str = "trip_id") -> DataFrame:
    """Merge ``batch`` into ``target`` on ``key``; fails first if ambiguous."""
    check_unambiguous(target, batch, key)
    return merged_rows(target, batch, key)
