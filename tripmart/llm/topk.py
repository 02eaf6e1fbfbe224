"""Exact search for the vectors with the largest inner products.

Candidates are processed by descending length. A rotation by singular vectors
moves most of a vector's length into its first components, so a few of them give
a partial sum, and the lengths of what remains bound the rest (Cauchy-Schwarz).
Only candidates whose bound reaches a score already found are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tripmart.llm.stored import checkpointed

#: Vectors in a block; the longest vectors that give every query its first scores and the rotation.
BLOCK, LONGEST = 4096, 2048
#: Rotated components in the partial sum.
HEAD = 16


def quantized(vectors: DataFrame, scale: float = 256.0) -> DataFrame:
    """vec_id and ``vector``: every component x as floor(scale * x), x as a double.

    Vectors without an id, and those that are NULL or hold a NULL or non-finite
    component, are left out.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(whole)
    return valid.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("vector"))


def _matrix(lists: list[list[int]], width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    out = np.zeros((len(lists), width), np.int64)
    for row, values in zip(out, lists):
        row[: len(values)] = values
    return out


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(float) ** 2).sum(1))


def _blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Packs consecutive rows: one row holds up to BLOCK ids and vectors, and the length of the longest."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        rows: list[list[int]] = []
        for part in parts:
            ids += part.column("vec_id").to_pylist()
            rows += part.column("vector").to_pylist()
            while len(ids) >= BLOCK:
                yield packed(ids[:BLOCK], rows[:BLOCK])
                ids, rows = ids[BLOCK:], rows[BLOCK:]
        if ids:
            yield packed(ids, rows)

    def packed(ids: list[int], rows: list[list[int]]) -> pa.RecordBatch:
        block = _matrix(rows, width)
        return pa.record_batch([pa.array([np.array(ids, np.int64).tobytes()]), pa.array([block.tobytes()]), pa.array([_lengths(block).max()])], ["ids", "vectors", "longest"])

    return vectors.select("vec_id", "vector").mapInArrow(run, "ids binary, vectors binary, longest double")


def block_pairs(blocks: DataFrame, asked: DataFrame) -> DataFrame:
    """Each block of candidates beside the blocks of queries that its longest vector may serve.

    The others are dropped before any vector is copied or shuffled. One number and
    one length for each block of queries reach the driver.
    """
    needs = [(r.block, r.needed) for r in asked.select("block", "needed").collect()]
    every = F.lit([b for b, _ in needs]).cast("array<long>"), F.lit([n for _, n in needs]).cast("array<double>")
    served = F.filter(F.arrays_zip(every[0].alias("block"), every[1].alias("needed")), lambda query: query["needed"] <= F.col("longest"))
    return blocks.withColumn("block", F.explode(F.transform(served, lambda query: query["block"]))).join(asked, "block")


def _place(groups: np.ndarray) -> np.ndarray:
    """Each row's place, from 0, within its run of equal values."""
    first = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])[: len(groups)])
    return np.arange(len(groups)) - np.repeat(first, np.diff(np.append(first, len(groups))))


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k largest scores, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    return order[_place(query[order]) < k]


def _search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best of some candidates, longest first, for each query, leaving out scores under ``least``."""
    length = _lengths(vectors)
    order = np.argsort(-length)
    ids, vectors, length = ids[order], vectors[order], length[order]
    of_query = _lengths(queries)
    slack = 1e-9 * (of_query.max(initial=0) * length.max(initial=0) + 1)  # for rounding
    # beyond this place, every vector is too short for any query
    with np.errstate(divide="ignore", invalid="ignore"):
        needed = np.where(least > slack, (least - slack) / of_query, 0).min(initial=np.inf)
    reach = int(np.searchsorted(-length, -needed, side="right"))
    ids, vectors, length = ids[:reach], vectors[:reach], length[:reach]

    turned, turned_queries = vectors @ rotation, queries @ rotation
    rest = np.sqrt((turned[:, HEAD:] ** 2).sum(1))
    rest_queries = np.sqrt((turned_queries[:, HEAD:] ** 2).sum(1))
    found: list[tuple[np.ndarray, ...]] = []
    for start in range(0, len(queries), 256):
        part = slice(start, start + 256)
        bound = turned_queries[part, :HEAD] @ turned[:, :HEAD].T + np.outer(rest_queries[part], rest)
        q, c = np.nonzero(bound >= (least[part] - slack)[:, None])
        q += start
        other = query_ids[q] != ids[c]
        q, c = q[other], c[other]
        score = np.concatenate([np.einsum("ij,ij->i", queries[q[i : i + 65536]], vectors[c[i : i + 65536]]) for i in range(0, max(1, len(q)), 65536)])
        enough = score >= least[q]
        q, c, score = q[enough], c[enough], score[enough]
        best = _best(q, ids[c], score, k)
        found.append((query_ids[q[best]], ids[c[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k candidates with the largest inner product for every query.

    Both tables hold vec_id and vector (integers). Returns query_id, rank (from
    1), vec_id and score. Ties go to the smaller vec_id, and a query never finds
    its own id. Vectors of unequal length count as if filled with zeros. Of
    queries that share an id, the smallest vector asks. Each of repeated candidate
    rows is a candidate.

    The rotation, and each query's first scores, come from the ``LONGEST``
    longest vectors, a bounded number. They only speed up the search.
    """
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    width = candidates.unionByName(queries).agg(F.max(F.size("vector"))).first()[0] or 1
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    ordered = candidates.withColumn("norm", norm)
    longest = ordered.orderBy(F.desc("norm"), "vec_id").limit(LONGEST).select("vec_id", "vector").collect()
    seed_ids, seeds = np.array([r.vec_id for r in longest], np.int64), _matrix([r.vector for r in longest], width)
    rotation = np.linalg.svd(seeds.astype(float).T @ seeds)[0]

    blocks = _blocks(ordered.repartitionByRange(F.desc("norm")).sortWithinPartitions(F.desc("norm")), width)
    asked = _blocks(queries, width).select(F.monotonically_increasing_id().alias("block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    schema = "query_id long, vec_id long, score long"

    def first_scores(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds the score that a candidate needs at least to be among each query's best, and the length it needs to serve any query."""
        for part in parts:
            for row in part.to_pylist():
                ids, vectors = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["queries"], np.int64).reshape(-1, width)
                none = np.full(len(ids), -np.inf)
                query, _, score = _search(ids, vectors, seed_ids, seeds, rotation, none, k)
                full = {q: s for q, s, n in zip(query.tolist(), score.tolist(), _place(query)) if n == k - 1}
                least = np.array([full.get(i, -np.inf) for i in ids.tolist()])
                needed = np.divide(least, _lengths(vectors), out=np.zeros(len(ids)), where=least > 0).min()
                yield pa.RecordBatch.from_pylist([row | {"least": least.tobytes(), "needed": needed * (1 - 1e-9)}])  # less, for rounding

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in part.to_pylist():
                pair = [np.frombuffer(row[n], np.int64) for n in ("query_ids", "queries", "ids", "vectors")]
                found = _search(pair[0], pair[1].reshape(-1, width), pair[2], pair[3].reshape(-1, width), rotation, np.frombuffer(row["least"]), k)
                yield pa.record_batch(list(map(pa.array, found)), ["query_id", "vec_id", "score"])

    asked = checkpointed(asked.mapInArrow(first_scores, "block long, query_ids binary, queries binary, least binary, needed double"))
    pairs = block_pairs(blocks, asked)
    # few blocks of queries are few join keys, so their pairs are dealt out again
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = pairs.repartition(tasks).mapInArrow(compare, schema)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
