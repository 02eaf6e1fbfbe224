"""Budgets against repeated sharing, and selections against their budgets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tripmart.llm import mixing


def brute_targets(sizes: dict, weights: dict) -> dict:
    """Shares the total by weight, cuts at three passes, and shares the excess again until none is above."""
    capped: dict = {}
    while True:
        free = [s for s in sizes if s not in capped]
        rest, total = sum(sizes.values()) - sum(capped.values()), sum(weights[s] for s in free)
        shares = {s: rest * weights[s] / total for s in free}
        above = {s: 3.0 * sizes[s] for s in free if shares[s] > 3 * sizes[s]}
        if not above:
            return capped | shares
        capped |= above


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(6)
    sources = ["b", "a", "é", "Z", None, "hot", "tiny", "empty"]
    made = [(i, " ".join("w" * rng.randrange(0, 60)), rng.choice([*sources[:5], *["hot"] * 4])) for i in range(3000)]
    return [*made, (3000, "one two", "tiny"), (3001, "", "empty"), (3002, None, "empty"), (None, "x y z", "a"), (5, made[5][1], made[5][2])]


@pytest.mark.parametrize("range_rows", [2_000, 100])
def test_mix(spark, rows, monkeypatch, range_rows):
    monkeypatch.setattr(mixing, "RANGE_ROWS", range_rows)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int").repartition(4)
    got = mixing.mix(docs).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, mixing.mix(docs.repartition(7)).collect()), key=repr)
    source_of = {i: s for i, _, s in rows}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        s = source_of[r.doc_id]
        sizes[s] += r.size
        taken[s] += r.taken
        target[s] = r.target
        assert r.taken <= 3 * r.size
    order = sorted(sizes, key=lambda s: (s is None, s))
    expected = brute_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(order)})
    assert len(got) == len(rows) and all(r.source_size == sizes[source_of[r.doc_id]] for r in got)
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 60 for s in sizes)


def test_better_documents_are_taken_more_often(spark):
    rows = [(i, "a b c", "st"[i % 2], 4.0 if i % 4 < 2 else 0.5) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, quality double")
    got = mixing.mix(docs, docs.select("doc_id", "quality")).collect()
    passes = lambda good: sum(r.passes for r in got if (r.doc_id % 4 < 2) == good and r.doc_id % 2 == 0)
    assert passes(True) > 2 * passes(False) > 0


def test_documents_repeat_as_often_as_taken(spark, rows):
    more = [*rows, *rows[:40], *((None, f"{'w ' * (i % 7)}{i}", "s") for i in range(60)), *[(None, "same words", None)] * 9]
    docs = spark.createDataFrame([(*r, "x") for r in more], "doc_id long, text string, source string, copy string")
    expected = Counter()
    for r in mixing.mix(docs).collect():
        expected[r.doc_id, r.source, r.size] += r.passes
    mixed = mixing.mixed_documents(docs)
    got = Counter((r.doc_id, r.source, len((r.text or "").split())) for r in mixed.collect())
    assert mixed.columns == docs.columns and got == +expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(docs).count() == 0 and mixing.mixed_documents(docs).count() == 0
