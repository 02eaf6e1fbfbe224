"""Nearest examples against a full comparison, and accuracy on documents whose labels were not used."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tripmart.llm import toxicity


def test_block_bounds_lose_no_neighbour():
    rng = np.random.default_rng(1)
    vectors = rng.random((500, 40)) * (rng.random((500, 40)) < 0.1)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    queries, examples = vectors[:100].astype(np.float32), vectors[100:].astype(np.float32)
    index = toxicity.Index(examples, rng.integers(0, 2, 400), 0.5, block=16)
    near, which = index.nearest(queries, 7)
    full = np.sort(queries @ index.vectors.T, axis=1)[:, ::-1][:, :7]
    assert np.allclose(near, full, atol=1e-6)
    assert np.allclose((queries[:, None] * index.vectors[which]).sum(2)[near > 0], near[near > 0], atol=1e-6)


def test_held_out_accuracy(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    insult = F.col("text").rlike("idiot|moron|scum|clown|loser|trash|pathetic|worthless|disgusting|stupid")
    known = docs.where("lang = 'en'").select("doc_id", insult.cast("int").alias("toxic"))
    scored = toxicity.score(docs, known.where("doc_id % 3 > 0")).join(known.where("doc_id % 3 = 0"), "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.95


def test_odd_rows(spark):
    # made up for the test: mild insults stand for toxic text
    rows = [(i, "you are a silly goose today", 1) for i in range(20)] + [(i, f"we met at the lake on day {i}", 0) for i in range(20, 60)]
    docs = spark.createDataFrame([*rows, (60, None, 5), (61, "", 5), (None, "silly goose", 5), (0, "silly", 5)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(None, 1), (61, None)], "doc_id long, toxic int")
    got = [(r.doc_id, r.score, r.predicted) for r in toxicity.score(docs, labels).collect()]
    assert len(got) == docs.count() and all(0 <= s <= 1 and p == (s >= 0.5) for _, s, p in got)
    scores = {i: s for i, s, _ in got}
    assert scores[None] > 0.5 > scores[60] == scores[61]
    assert {r.score for r in toxicity.score(docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity.score(docs.limit(0), labels).count() == 0


def test_copies_do_not_push_out_other_examples(spark):
    # made up for the test: mild insults stand for toxic text
    copied = "you " + " ".join(f"rotten{i}" for i in range(30))
    rows = [(i, copied, 1) for i in range(300)] + [(i, f"you are a silly goose on day {i}", 1) for i in range(300, 340)] + [(i, f"we met at the lake on day {i}", 0) for i in range(340, 700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score(docs.select("doc_id", "text"), docs.where("doc_id % 4 > 0").select("doc_id", "toxic"), max_terms=10, max_examples=200)
    predicted = {r.doc_id: r.predicted for r in scored.collect()}
    assert all(predicted[i] == (i < 340) for i in range(300, 700))


def test_mostly_toxic_labels_and_their_evidence(spark):
    # made up for the test: mild insults stand for toxic text
    rows = [(i, f"you are a silly goose on day {i}", 1) for i in range(120)] + [(i, f"we met at the lake on day {i}", 0) for i in range(120, 160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.score(docs.select("doc_id", "text"), docs.where("doc_id % 4 > 0").select("doc_id", "toxic")).collect()
    assert all(r.predicted == (r.doc_id < 120) for r in got)
    assert all(len(r.examples) == 15 and {(e.doc_id < 120, e.toxic) for e in r.examples} == {(r.doc_id < 120, r.predicted)} for r in got)
    assert all(e.doc_id % 4 > 0 and 0 < e.similarity < 1.001 for r in got for e in r.examples)
