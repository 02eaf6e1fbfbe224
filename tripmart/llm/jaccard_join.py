"""Joining documents whose sets of word n-grams are nearly equal, without losing a link.

The join treats sets by size. A small set can only be linked to sets with which it
shares a subset of fixed size, so all its subsets of that size are enumerated. For a
large set there are far too many. Its shingles are dealt by hash into more parts than
linked sets can differ in, so linked sets hold the same shingles in some part; an
inverted list for each part's content names the sets that have it, and large sets
scan their lists. The boundary is the size from which enumerating costs more.

Sets that meet in a list are compared by a sketch first: one bit for each of many
classes of shingles says whether their number is odd, so differing bits never exceed
differing shingles. What passes is checked on the whole sets. To keep large groups of
near copies from being checked pair by pair, each set is first checked against its
nearest one. Then come pairs that would join the components so found, and at last all
pairs of sets that are still apart.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm import batches, rolling, simhash
from tripmart.llm.components import connected_components, extended_components
from tripmart.llm.stored import checkpointed

SLICE = 4 << 20
SKETCH_BITS = 512
#: Parts beyond those that must agree, so that a set needn't be found by its empty parts.
SPARE = 2
#: Cost of scanning a part's list, in enumerated subsets: its sets are often alike without being linked.
SCAN_COST = 8
#: Sets compared within one task, and the longest list that is compared in one piece.
TASK_ROWS, PIECE = 50_000, 4096
_CLASS, _PART, _SUBSET = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x9E3779B1))


class Sizes:
    """What the least similarity, in percent, says about sets of each size.

    Sizes fall into classes, so that linked sets lie in the same class or in
    neighbouring ones. ``tops`` are the largest sizes of the classes.
    """

    def __init__(self, percent: int, largest: int = 1 << 40):
        self.percent, self.tops = percent, [1]
        while self.tops[-1] < largest:
            self.tops.append(max(self.tops[-1] + 1, self.tops[-1] * 100 // percent))
        self.parts = np.array([self.differing(2 * top) + 1 + SPARE for top in self.tops])
        self.tops = np.array(self.tops)
        self.boundary = next(n for n in itertools.count(1) if self.subsets(n) > SCAN_COST * self.lists(n))

    def differing(self, total):
        """How many shingles only one of two linked sets can hold, given the sum of their sizes."""
        return total * (100 - self.percent) // (100 + self.percent)

    def missing(self, n: int) -> int:
        """How many shingles of a set of size ``n`` a linked set can lack."""
        return n * (100 - self.percent) // 100

    def subsets(self, n: int) -> int:
        return sum(math.comb(n, k) for k in range(self.missing(n) + 1))

    def lists(self, n: int) -> int:
        at = int(np.searchsorted(self.tops, n))
        return int(self.parts[at] + self.parts[at + 1])


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as ascending hashes, and the number of the text that each stands in."""
    words = rolling.words(pc.ascii_lower(texts))
    first, found = words.windows(size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    start = (np.cumsum(words.counts) - words.counts)[short]
    whole = rolling.segment_hash(rolling.prefix_hash(words.hash, rolling._WORD_BASE), start, start + words.counts[short], rolling._WORD_BASE)
    owner, hashes = np.concatenate([words.text()[first], short]), np.concatenate([found, whole])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1]))[: len(owner)]
    return owner[new], hashes[new]


def _digests(hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """One number for each text's whole set; texts without shingles have zero."""
    total, ends = np.append(np.uint64(0), np.cumsum(rolling.mix(hashes), dtype=np.uint64)), np.cumsum(n)
    return np.where(n > 0, rolling.mix(total[ends] - total[ends - n] + n.astype(np.uint64)), np.uint64(0))


def _subset_keys(owner: np.ndarray, hashes: np.ndarray, n: np.ndarray, sizes: Sizes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text and key of every subset that small sets are found by."""
    starts = np.cumsum(n) - n
    for size in range(1, sizes.boundary):
        texts = np.flatnonzero(n == size)
        if not len(texts) or size * 100 // sizes.percent == size:
            continue  # so small a set is only linked to equal ones
        members = hashes[starts[texts][:, None] + np.arange(size)]
        total = members.sum(1, dtype=np.uint64)[:, None]
        for lacking in range(sizes.missing(size) + 1):
            chosen = np.array([*itertools.combinations(range(size), lacking)], np.int64)
            keys = rolling.mix(total - members[:, chosen].sum(2, dtype=np.uint64) + _SUBSET * np.uint64(size - lacking))
            yield np.repeat(texts, keys.shape[1]), keys.ravel()


def _part_keys(owner: np.ndarray, hashes: np.ndarray, n: np.ndarray, sizes: Sizes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text and key of every part that large sets, and small ones that may be linked to them, are found by."""
    listed = n >= sizes.boundary - sizes.missing(sizes.boundary)
    inside = listed[owner]
    owner, hashes = owner[inside], hashes[inside]
    if not len(owner):
        return
    for ahead in (0, 1):  # linked sets meet in the class of the larger one
        size_class = np.searchsorted(sizes.tops, n) + ahead
        parts = sizes.parts[size_class]
        part = ((hashes >> np.uint64(32)) * parts[owner].astype(np.uint64)) >> np.uint64(32)  # ascending, as hashes are
        begin = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])))
        text, content = owner[begin], np.add.reduceat(hashes, begin)
        key = lambda text, part, content: rolling.mix(content + _PART * (part + np.uint64(1)) + _CLASS * size_class[text].astype(np.uint64))
        yield text, key(text, part[begin], content)
        filled = np.bincount(text, minlength=len(n))
        for sparse in np.flatnonzero(listed & (parts - filled > SPARE)):
            empty = np.setdiff1d(np.arange(parts[sparse]), part[begin][text == sparse].astype(np.int64)).astype(np.uint64)
            yield np.full(len(empty), sparse), key(np.full(len(empty), sparse), empty, np.uint64(0))


def _sketches(owner: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """For each text, which of SKETCH_BITS classes hold an odd number of its shingles, as rows of bytes."""
    at = owner * SKETCH_BITS + (hashes & np.uint64(SKETCH_BITS - 1)).astype(np.int64)
    odd = np.bincount(at, minlength=texts * SKETCH_BITS).reshape(texts, SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8), axis=1)


def _described(docs: DataFrame, size: int, sizes: Sizes) -> DataFrame:
    """doc_id, n_shingles, the set's digest, its sketch and the keys of the lists that it stands in.

    Of equal sets that one task reads, only the first has keys.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in batches.slices(parts, "text", SLICE):
            rows = part.num_rows
            owner, hashes = _shingles(part.column("text"), size)
            n = np.bincount(owner, minlength=rows)
            digests = _digests(hashes, n)
            found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64)), *_subset_keys(owner, hashes, n, sizes), *_part_keys(owner, hashes, n, sizes)]
            texts, keys = (np.concatenate(x) for x in zip(*found))
            fresh = np.zeros(rows, bool)
            for i, digest in enumerate(digests.tolist()):
                fresh[i] = digest not in seen
                seen.add(digest)
            texts, keys = texts[fresh[texts]], keys[fresh[texts]]
            keys = keys[np.argsort(texts, kind="stable")].view(np.int64)
            offsets = np.append(0, np.cumsum(np.bincount(texts, minlength=rows))).astype(np.int32)
            sketches = pa.array([row.tobytes() for row in _sketches(owner, hashes, rows)], pa.binary())
            columns = [part.column("doc_id"), n, digests.view(np.int64), sketches, pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys))]
            yield pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["doc_id", "n_shingles", "digest", "sketch", "keys"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, digest long, sketch binary, keys array<long>")


def _lists(described: DataFrame) -> DataFrame:
    """The inverted lists that hold at least two different sets: list, digest and entries (the list's length).

    Lists with the same sets count as one.
    """
    entries = described.select("digest", F.explode("keys").alias("key"))
    alike = Window.partitionBy("key")
    members = entries.select(
        "digest", F.min("digest").over(alike).alias("least"), F.max("digest").over(alike).alias("most"),
        F.bit_xor(F.xxhash64("digest")).over(alike).alias("members"), F.count("*").over(alike).alias("entries"),
    )
    shared = members.where("least < most")
    return shared.groupBy(F.xxhash64("members", "least", "most").alias("list"), "digest").agg(F.max("entries").alias("entries"))


def _compared(lists: DataFrame, sets: DataFrame, sizes: Sizes, take: str) -> DataFrame:
    """Pairs of sets of different components that share a list and may be linked by size and sketch: a and b.

    ``sets`` has digest, n, sketch and component. ``take`` says which pairs are needed:
    ``nearest`` for each set and the one with the fewest differing bits, ``joining`` for
    close pairs that would join all components of a list that can be joined, ``every``
    for all. Long lists are cut into pieces, and each two pieces are compared in a task
    of their own.
    """
    rows = lists.join(sets, "digest")
    pieces = F.ceil(F.col("entries") / PIECE).cast("int")
    own = F.pmod(F.xxhash64("digest"), pieces.cast("long")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), pieces - 1), lambda i: F.xxhash64("list", F.least(i, own), F.greatest(i, own)))
    rows = rows.select("digest", "n", "sketch", "component", F.explode(cells).alias("cell"))
    tasks = F.lit(max(1, lists.count() // TASK_ROWS))

    def run(table: pa.Table) -> pa.Table:
        cell, n, digest, component = (table[c].to_numpy() for c in ("cell", "n", "digest", "component"))
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(cell), -1)
        order = np.lexsort((n, cell))
        begin = np.flatnonzero(np.append(True, np.diff(cell[order]) != 0))
        mixed = np.minimum.reduceat(component[order], begin) != np.maximum.reduceat(component[order], begin)
        order = order[np.repeat(mixed, np.diff(np.append(begin, len(order))))]
        cell, n, digest, component, sketch = (x[order] for x in (cell, n, digest, component, sketch))
        # rows of one list and component share a label
        _, first, same = np.unique(np.stack([cell, component]), axis=1, return_index=True, return_inverse=True)
        labels, found = first[same.ravel()], []
        while True:
            best = np.full(len(cell), SKETCH_BITS << 32)
            at, step = np.arange(len(cell)), 0
            while len(at):
                step += 1
                at = at[at + step < len(cell)]
                # sets of a list are ordered by size, so one that is too small for its step-th successor is done
                at = at[(cell[at] == cell[at + step]) & (100 * n[at] >= sizes.percent * n[at + step])]
                left = at[labels[at] != labels[at + step]]
                gap = np.bitwise_count(sketch[left] ^ sketch[left + step]).sum(1, dtype=np.int64)
                near = gap <= sizes.differing(n[left] + n[left + step])
                left, gap = left[near], gap[near]
                if take == "every":
                    found.append((left, left + step, gap))
                else:
                    np.minimum.at(best, left, gap << 32 | left + step)
                    np.minimum.at(best, left + step, gap << 32 | left)
            close = np.flatnonzero(best < SKETCH_BITS << 32)
            if len(close):
                found.append((close, best[close] & 0xFFFFFFFF, best[close] >> 32))
            if take != "joining" or not len(close):
                break
            labels = simhash._join(labels, *found[-1][:2])
        a, b, gap = (np.concatenate(x) for x in zip(*found)) if found else np.zeros((3, 0), np.int64)
        return pa.table({"a": digest[a], "b": digest[b], "gap": gap})

    pairs = rows.withColumn("task", F.pmod("cell", tasks)).groupBy("task").applyInArrow(run, "a long, b long, gap long")
    if take == "nearest":
        return pairs.groupBy("a").agg(F.min(F.struct("gap", "b")).alias("best")).select("a", "best.b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _whole_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """digest and shingles of the documents with these ids."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches.slices(parts, "text", SLICE):
            owner, hashes = _shingles(part.column("text"), size)
            n = np.bincount(owner, minlength=part.num_rows)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)).astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.record_batch([pa.array(_digests(hashes, n).view(np.int64)), lists], ["digest", "shingles"])

    texts = docs.select("doc_id", "text").join(ids.select(F.col("doc_id").alias("wanted")).distinct(), F.expr("doc_id <=> wanted"), "left_semi")
    return texts.select("text").mapInArrow(run, "digest long, shingles array<long>")


def _linked(pairs: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    side = lambda name: whole.select(F.col("digest").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    enough = 100 * both >= percent * (F.size("a_set") + F.size("b_set") - both)
    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").where(enough).select("a", "b")


def join_similar(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Returns doc_id, n_shingles and component_id for every document.

    A document's set holds its distinct shingles of ``size`` words, with A to Z in
    lower case; fewer words form one shingle. Documents are linked when the sets'
    intersection has at least ``percent`` percent of their union; ``component_id`` is
    the smallest doc_id that links reach. A text without words, or NULL, has an empty
    set and no links. Repeated rows are each returned. A row without an id is linked
    like any other but never names its component. Shingles and sets are told apart by
    64-bit hashes.
    """
    sizes = Sizes(percent)
    described = checkpointed(_described(docs, size, sizes))
    distinct = described.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
    distinct = checkpointed(distinct)
    lists = checkpointed(_lists(described))

    alone = distinct.withColumn("component", F.col("digest"))
    nearest = checkpointed(_compared(lists, alone, sizes, "nearest"))
    near = nearest.select(F.col("a").alias("digest")).union(nearest.select("b")).distinct()
    close = checkpointed(distinct.join(near, "digest"))  # a set without a near one has no link at all
    whole = checkpointed(_whole_sets(docs, close.select(F.col("first_id").alias("doc_id")), size))
    groups = connected_components(_linked(nearest, whole, percent))
    for take in ("joining", "every"):
        grouped = close.join(groups, close["digest"] == groups["node"], "left").select("digest", "n", "sketch", F.coalesce("component", "digest").alias("component"))
        groups = extended_components(groups, checkpointed(_linked(_compared(lists, grouped, sizes, take), whole, percent)))

    rooted = distinct.join(groups.withColumnRenamed("node", "digest"), "digest", "left").select("digest", "first_id", F.coalesce("component", "digest").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("name"))
    named = rooted.join(names, "root").select("digest", "name")
    return described.join(named, "digest", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("name")).otherwise(F.col("doc_id")).alias("component_id"))
