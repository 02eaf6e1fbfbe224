"""Finding near-duplicate documents by SimHash fingerprints.

A fingerprint takes each bit by majority over the hashes of a document's word
shingles. Distinct fingerprints meet in every group whose bits they share: two
that differ in ``d`` bits agree on at least one choice of blocks, so no link is
lost. Inside a group, a table holds each fingerprint's distances to many pivots.
Pairs whose distances to any pivot differ by more than ``d`` cannot be linked
and are discarded; the others are verified.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm import batches
from tripmart.llm.components import connected_components
from tripmart.llm.stored import checkpointed

SLICE = 8 << 20
PIVOTS = np.random.default_rng(7).integers(0, 1 << 64, 12, np.uint64, endpoint=False)
#: Fingerprints compared within one task, and the group size from which links are followed one by one.
TASK_ROWS, DENSE = 200_000, 4096
_LOW_BITS = np.uint64(0x0101010101010101)


def _hashes(words: list[bytes], size: int) -> list[int]:
    """XXH64 of every shingle; fewer words than ``size`` form one shingle."""
    if not words:
        return []
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    starts = [0, *itertools.accumulate(len(w) + 1 for w in words)]
    return [digest(joined[a : b - 1], 42) for a, b in zip(starts, starts[min(size, len(words)) :])]


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each document, the bits set in over half of its hashes.

    Eight byte counters share a 64-bit number, which holds up to 255 hashes.
    """
    out = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return out
    ends = np.cumsum(counts[filled])
    blocks = -(-counts[filled] // 255)
    inner = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    starts = np.repeat(ends - counts[filled], blocks) + 255 * inner
    first = np.cumsum(blocks) - blocks
    for bit in range(8):
        packed = np.add.reduceat((hashes >> np.uint64(bit)) & _LOW_BITS, starts)
        totals = np.add.reduceat(packed.view(np.uint8).reshape(-1, 8).astype(np.int64), first)
        majority = (2 * totals > counts[filled][:, None]).astype(np.uint64)
        out[filled] |= (majority << (np.arange(8, dtype=np.uint64) * np.uint64(8) + np.uint64(bit))).sum(1, dtype=np.uint64)
    return out


def fingerprints(docs: DataFrame, size: int = 4) -> DataFrame:
    """Returns doc_id and fingerprint (64 bits as a long) for every document.

    Letters A to Z count as lower case. A text without words, or NULL, has
    fingerprint zero. Other columns are left out.
    """
    return _with_fingerprint(docs, size, ["doc_id"])


def _with_fingerprint(docs: DataFrame, size: int, names: list[str]) -> DataFrame:
    """The named columns of all documents, and ``fingerprint``."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches.slices(parts, "text", SLICE):
            hashes = [_hashes(t.lower().split(), size) for t in batches.as_bytes(part.column("text"))]
            counts = np.array(list(map(len, hashes)), np.int64)
            flat = np.fromiter(itertools.chain.from_iterable(hashes), np.uint64, counts.sum())
            yield pa.record_batch([*map(part.column, names), pa.array(_majority(flat, counts).view(np.int64))], [*names, "fingerprint"])

    fields = [docs.schema[name] for name in names]
    return docs.select(*names, "text").mapInArrow(run, T.StructType([*fields, T.StructField("fingerprint", T.LongType())]))


def block_masks(rows: int, distance: int) -> list[int]:
    """Masks over a fingerprint's bits such that any two within ``distance`` agree under at least one.

    Bits are cut into blocks, and each mask keeps all but ``distance`` of them.
    More rows call for more blocks, which make longer keys and smaller groups.
    """
    blocks = distance + 1
    while blocks < min(distance + 4, 64) and rows > 64 << (64 * (blocks - distance) // blocks):
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in itertools.combinations(parts, blocks - distance)]


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Gives linked rows the smallest label that they reach.

    Every label is a row that has itself as label, before and after each pass. So
    a pass only changes such rows, and links that it has joined stay joined.
    """
    while len(a):
        left, right = labels[a], labels[b]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != (shorter := labels[labels])).any():
            labels = shorter
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]
    return labels


def _near_pairs(key: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs of rows with equal keys, for rows sorted by key and first pivot distance."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int16)
    at, step = np.arange(len(prints)), 0
    while len(at):
        step += 1
        at = at[at + step < len(prints)]
        # rows are sorted by the first pivot, so a row that is too far from its step-th successor is done
        at = at[(key[at] == key[at + step]) & (table[at + step, 0] - table[at, 0] <= distance)]
        left = at
        for pivot in range(1, len(PIVOTS)):
            left = left[np.abs(table[left, pivot] - table[left + step, pivot]) <= distance]
        left = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= distance]
        yield left, left + step


def _reached(prints: np.ndarray, distance: int) -> np.ndarray:
    """Labels of one large group: follows links outwards, comparing each row only with rows not yet reached."""
    labels, rest = np.zeros(len(prints), np.int64), np.arange(len(prints))
    while len(rest):
        root, queue, rest = rest[0], [rest[0]], rest[1:]
        while queue:
            row = queue.pop()
            labels[row] = root
            near = np.bitwise_count(prints[rest] ^ prints[row]) <= distance
            if near.any():
                queue.extend(rest[near].tolist())
                rest = rest[~near]
    return labels


def links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links between distinct fingerprints: enough of them to connect all that are within ``distance`` bits.

    ``prints`` has one long column, ``fingerprint``, without repeats.
    """
    rows = prints.count()
    masks = block_masks(rows, distance)
    tasks = max(1, rows * len(masks) // TASK_ROWS)
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("bits")) for i, m in enumerate(masks))))
    keyed = prints.select("fingerprint", keys.alias("key")).select("fingerprint", F.xxhash64("key.mask", "key.bits").alias("key"))

    def run(table: pa.Table) -> pa.Table:
        key, values = (table.column(n).to_numpy() for n in ("key", "fingerprint"))
        prints_ = values.view(np.uint64)
        order = np.lexsort((np.bitwise_count(prints_ ^ PIVOTS[0]), key))
        key, prints_ = key[order], prints_[order]
        edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
        sizes = np.diff(edges)
        labels = np.arange(len(key))
        for start, size in zip(edges[:-1][sizes > DENSE], sizes[sizes > DENSE]):
            labels[start : start + size] = start + _reached(prints_[start : start + size], distance)
        small = np.flatnonzero(np.repeat(sizes <= DENSE, sizes))
        for a, b in _near_pairs(key[small], prints_[small], distance):
            labels = _join(labels, small[a], small[b])
        linked = labels != np.arange(len(labels))
        return pa.table({"a": prints_[linked].view(np.int64), "b": prints_[labels[linked]].view(np.int64)})

    return keyed.withColumn("task", F.pmod("key", F.lit(tasks))).groupBy("task").applyInArrow(run, "a long, b long")


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def _groups(docs: DataFrame, size: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """Every document's fingerprint; and each fingerprint's smallest doc_id and ``root``, which its group shares."""
    prints = checkpointed(fingerprints(docs, size))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(links(distinct.select("fingerprint"), distance))
    rooted = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint"))
    return prints, rooted


def near_duplicates(docs: DataFrame, size: int = 4, distance: int = 4) -> DataFrame:
    """Returns doc_id, fingerprint (16 hex digits) and component_id for every document.

    Documents are linked when their fingerprints differ in ``distance`` bits or
    fewer; ``component_id`` is the smallest doc_id that links reach. Texts without
    words share fingerprint zero and are linked like any other. Repeated rows are
    each returned. A row without an id is grouped, but never names its group.
    """
    prints, rooted = _groups(docs, size, distance)
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(named, "root").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, size: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns: the one with the smallest id.

    Rows are told apart by id and fingerprint together, so a text isn't lost because
    another one has its id. A row without an id stays only if no row of its group has one.
    """
    _, rooted = _groups(docs, size, distance)
    heads = rooted.groupBy("root").agg(F.min(F.struct(F.col("first_id").isNull().alias("unnamed"), "first_id", "fingerprint")).alias("head"))
    heads = heads.select(F.col("head.first_id").alias("head_id"), F.col("head.fingerprint").alias("head_print"))
    rows = _with_fingerprint(docs.select("doc_id", "text", F.struct("*").alias("row")), size, ["doc_id", "row"])
    kept = rows.join(heads, F.expr("fingerprint = head_print and doc_id <=> head_id"), "left_semi")
    return kept.dropDuplicates(["doc_id", "fingerprint"]).select("row.*")
