"""Inner-product search against comparing every pair."""

from __future__ import annotations

import math
import random

import pytest

from tripmart.llm import topk


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(8)
    made = [(i, [rng.gauss(0, 0.1) * rng.choice([1, 1, 6]) for _ in range(24)]) for i in range(700)]
    ties = [(1000 + i, made[5][1]) for i in range(9)]
    odd = [(2000, None), (2001, [None, 0.5]), (2002, [math.nan, 1.0]), (2003, [math.inf]), (2004, []), (2005, [0.0] * 24), (2006, [3.0, -3.0]), (None, [1.0] * 24)]
    return made + ties + odd


def brute(rows: list[tuple], queries: set[int], k: int) -> list[tuple]:
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in sorted(queries & whole.keys()):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return out


@pytest.mark.parametrize("block, longest", [(4096, 2048), (64, 40), (64, 3)])
def test_matches_comparing_every_pair(spark, rows, monkeypatch, block, longest):
    monkeypatch.setattr(topk, "BLOCK", block)
    monkeypatch.setattr(topk, "LONGEST", longest)
    vectors = topk.quantized(spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, rank int").repartition(4))
    got = topk.top_k(vectors, vectors.where("vec_id % 5 = 0"), 5)
    assert sorted(map(tuple, got.collect())) == brute(rows, {i for i, _ in rows if i is not None and i % 5 == 0}, 5)


def test_fewer_candidates_than_asked_for_and_none(spark):
    vectors = topk.quantized(spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, 0.5])], "vec_id long, embedding array<float>"))
    assert [(r.query_id, r.vec_id, r.score) for r in topk.top_k(vectors, vectors.where("vec_id = 0")).collect()] == [(0, 1, 256 * 128 + 512 * 128)]
    assert topk.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_blocks_of_short_vectors_are_dropped_before_the_search(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(i, [rng.uniform(0.5, 1) * (8 if i < 60 else 0.01) for _ in range(8)]) for i in range(600)]
    for name in ("BLOCK", "LONGEST"):
        monkeypatch.setattr(topk, name, 50)
    paired, pair = [], topk.block_pairs
    monkeypatch.setattr(topk, "block_pairs", lambda blocks, asked: paired.append((blocks.count(), asked.count(), pair(blocks, asked).count())) or pair(blocks, asked))
    vectors = topk.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)
    assert sorted(map(tuple, got.collect())) == brute(rows, set(range(0, 600, 50)), 5)
    blocks, asked, kept = paired[0]
    assert 0 < kept < blocks * asked / 2
