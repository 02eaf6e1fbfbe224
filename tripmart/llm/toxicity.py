"""Scoring toxicity by the nearest labelled examples.

Documents and examples are TF-IDF vectors over the words that tell toxic from
other labelled documents. The nearest examples by exact cosine vote, weighted by
their similarity. Examples lie in blocks of an inverted index that knows each
word's largest weight in each block. A block whose bound cannot reach the
similarity already found is never opened.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import batches
from tripmart.llm.stored import checkpointed

SLICE = 8 << 20
_EDGES = b".,;:!?\"'()[]"


def terms(text: bytes) -> list[bytes]:
    """Words in lower case without punctuation around them."""
    return [w.strip(_EDGES) for w in text.lower().split()]


def _term_counts(docs: DataFrame) -> DataFrame:
    """For every term: the documents, and the toxic ones, that hold it. Batches are counted before they are shuffled."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches.slices(parts, "text", SLICE):
            every, toxic = Counter(), Counter()
            for text, label in zip(batches.as_bytes(part.column("text")), part.column("toxic").to_pylist()):
                found = set(terms(text))
                every.update(found)
                if label:
                    toxic.update(found)
            yield pa.record_batch([pa.array(list(every), pa.binary()), pa.array(list(every.values())), pa.array([toxic[t] for t in every])], ["term", "docs", "toxic"])

    return docs.select("text", "toxic").mapInArrow(run, "term binary, docs long, toxic long").groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))


def choose_terms(labelled: DataFrame, most: int) -> list[bytes]:
    """The terms that tell toxic from other documents most clearly, at most ``most`` for either class.

    A term marks the class whose odds it more than doubles. Its evidence is the
    log-likelihood that its toxic share differs from the overall share. Terms
    without such evidence are left out.
    """
    n, n_toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n_toxic or n_toxic == n:
        return []
    overall, toxic, other = n_toxic / n, F.col("toxic"), F.col("docs") - F.col("toxic")
    part = lambda count, expected: F.when(count > 0, count * F.log(count / F.col("docs") / expected)).otherwise(0.0)
    counts = _term_counts(labelled).where(F.length("term") > 0).withColumn("evidence", part(toxic, overall) + part(other, 1 - overall))
    marks = F.when((toxic >= 2) & (toxic * (1 - overall) > 2 * other * overall), 1).when((other >= 2) & (other * overall > 2 * toxic * (1 - overall)), 0)
    marking = checkpointed(counts.where("evidence > 6").select("term", "evidence", marks.alias("marks")))
    return [bytes(r.term) for label in (1, 0) for r in marking.where(F.col("marks") == label).orderBy(F.desc("evidence"), "term").limit(most).collect()]


def document_shares(docs: DataFrame, vocabulary: list[bytes]) -> np.ndarray:
    """Inverse document frequency of the vocabulary over all documents."""
    place = {t: i for i, t in enumerate(vocabulary)}

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.zeros(len(place), np.int64), 0
        for part in batches.slices(parts, "text", SLICE):
            for text in batches.as_bytes(part.column("text")):
                held[[place[t] for t in place.keys() & set(terms(text))]] += 1
                n += 1
        yield pa.record_batch([pa.array(range(-1, len(place))), pa.array([n, *held.tolist()])], ["place", "docs"])

    counted = docs.select("text").mapInArrow(run, "place long, docs long").groupBy("place").agg(F.sum("docs").alias("docs")).collect()
    docs_with = {r.place: r.docs for r in counted}
    return np.array([np.log((1 + docs_with.get(-1, 0)) / (1 + docs_with.get(i, 0))) + 1 for i in range(len(place))])


def _vectors(places: list[list[int]], idf: np.ndarray) -> np.ndarray:
    """One TF-IDF vector of length one (or zero) for each text, given the places of its terms."""
    rows = np.repeat(np.arange(len(places)), list(map(len, places)))
    out = np.zeros((len(places), len(idf)), np.float32)
    np.add.at(out, (rows, np.fromiter(itertools.chain.from_iterable(places), np.int64, len(rows))), 1)
    out = np.log1p(out) * idf.astype(np.float32)
    return out / np.maximum(np.sqrt((out**2).sum(1, keepdims=True)), 1e-12)


class Index:
    """Examples in blocks, with the largest weight of every term in every block."""

    def __init__(self, vectors: np.ndarray, toxic: np.ndarray, prior: float, block: int = 64):
        order = np.lexsort((vectors.argmax(1), toxic)) if vectors.size else np.arange(len(vectors))  # like examples share a block
        self.order, self.vectors, self.toxic, self.prior, self.block = order, vectors[order], toxic[order].astype(np.float64), prior, block
        self.most = np.array([self.vectors[i : i + block].max(0) for i in range(0, len(vectors), block)])

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Similarity and place of each query's k nearest examples."""
        near, which = np.zeros((len(queries), k), np.float32), np.full((len(queries), k), -1)
        bounds = queries @ self.most.T
        order = np.argsort(-bounds, axis=1)
        for step in range(bounds.shape[1]):
            opened = order[:, step]
            active = np.flatnonzero(bounds[np.arange(len(queries)), opened] > near[:, -1])
            if not len(active):
                break
            for b in np.unique(opened[active]):
                rows = active[opened[active] == b]
                start = b * self.block
                scores = queries[rows] @ self.vectors[start : start + self.block].T
                scores = np.hstack([near[rows], scores])
                places = np.hstack([which[rows], np.broadcast_to(np.arange(start, start + scores.shape[1] - k), (len(rows), scores.shape[1] - k))])
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                near[rows], which[rows] = np.take_along_axis(scores, best, 1), np.take_along_axis(places, best, 1)
        return near, which

    def votes(self, near: np.ndarray, which: np.ndarray) -> np.ndarray:
        """The toxic share among the nearest examples by weight, drawn to the overall share where little is alike."""
        weight = near.astype(np.float64) ** 2
        toxic = np.where(which >= 0, self.toxic[which], 0)
        return ((weight * toxic).sum(1) + 0.5 * self.prior) / (weight.sum(1) + 0.5)


def _evidence(near: np.ndarray, which: np.ndarray, ids: np.ndarray, toxic: np.ndarray) -> pa.ListArray:
    """The examples that voted on each text, nearest first."""
    voted = (which >= 0) & (near > 0)
    place = which[voted]
    each = pa.StructArray.from_arrays([pa.array(ids[place], pa.int64()), pa.array(toxic[place], pa.int32()), pa.array(near[voted], pa.float32())], ["doc_id", "toxic", "similarity"])
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(voted.sum(1))), pa.int32()), each)


def sample_labels(labels: DataFrame, most: int = 20_000) -> DataFrame:
    """At most ``most`` labelled ids (doc_id and toxic), drawn by a hash of the id: few enough to broadcast."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def score(docs: DataFrame, labels: DataFrame, k: int = 15, max_terms: int = 1024, max_labels: int = 20_000, max_examples: int = 4096) -> DataFrame:
    """Returns doc_id, score (0 to 1), predicted (1 from 0.5 on) and examples for every document.

    ``examples`` are those that voted, nearest first: doc_id, toxic and similarity.

    ``labels`` has doc_id and toxic (0 or 1). At most ``max_labels`` of them choose
    the terms, and ``max_examples`` of these are the examples. Copies of a text count
    once for both, as toxic if one of them is. Word frequencies
    come from all documents. A text without any of the terms, an empty one or
    NULL gets the overall toxic share. Without toxic labels, every score is zero.
    """
    sample = F.broadcast(sample_labels(labels, max_labels))
    known = docs.select("doc_id", "text").join(sample, "doc_id")
    labelled = checkpointed(known.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")))
    vocabulary = choose_terms(labelled, max_terms)
    idf = document_shares(docs, vocabulary)
    place = {t: i for i, t in enumerate(vocabulary)}
    prior = float(labelled.agg(F.avg("toxic")).first()[0] or 0)

    def held(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches.slices(parts, "text", SLICE):
            found = [[place[t] for t in terms(text) if t in place] for text in batches.as_bytes(part.column("text"))]
            yield pa.record_batch([part.column("doc_id"), pa.array(found, pa.list_(pa.int32())), part.column("toxic")], ["doc_id", "places", "toxic"])

    chosen = labelled.orderBy(F.xxhash64("text"), "toxic").limit(max_examples)
    examples = chosen.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(held, "doc_id long, places array<int>, toxic int").collect()
    ids, toxic = np.array([r.doc_id for r in examples], np.int64), np.array([r.toxic for r in examples], np.int8)
    vectors = _vectors([r.places for r in examples], idf)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(vectors, toxic, prior) if place and len(toxic) else None
        for part in batches.slices(parts, "text", SLICE):
            found = [[place[t] for t in terms(text) if t in place] for text in batches.as_bytes(part.column("text"))]
            near, which = index.nearest(_vectors(found, idf), k) if index else (np.zeros((len(found), k), np.float32), np.full((len(found), k), -1))
            scores = index.votes(near, which) if index else np.full(len(found), prior)
            voted = _evidence(near, np.where(which >= 0, index.order[which], -1) if index else which, ids, toxic)
            yield pa.record_batch([part.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), voted], ["doc_id", "score", "predicted", "examples"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int, examples array<struct<doc_id:long,toxic:int,similarity:float>>")
