"""Repeated passages against a brute-force model."""

from __future__ import annotations

import random

import pytest

from tripmart.llm import substring_dedup

SIZE = 5


def brute(rows: list[tuple], size: int) -> list[tuple]:
    """Looks every window up in a table of all windows' smallest ids."""
    last = substring_dedup.LAST_ID
    texts = [(i, last if i is None else i, (t or "").encode().split()) for i, t in rows]
    first: dict[tuple, int] = {}
    for _, key, words in texts:
        for k in range(len(words) - size + 1):
            w = tuple(words[k : k + size])
            first[w] = min(first.get(w, key), key)
    out = []
    for given, key, words in texts:
        gone = {k + j for k in range(len(words) - size + 1) if first[tuple(words[k : k + size])] < key for j in range(size)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        out.append((given, len(words), len(gone), kept))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    passages = [" ".join(rng.choices("abcdefgh", k=rng.randrange(4, 30))) for _ in range(12)]
    made = [(i, " ".join(rng.choice(passages) if rng.random() < 0.4 else rng.choice(["xé", "y", "z\n", "w v"]) for _ in range(rng.randrange(0, 25)))) for i in range(150)]
    odd = [(200, None), (201, ""), (202, " \t\n"), (None, passages[0] + " q " + passages[1]), (3, passages[2]), (3, passages[2]), (203, "a " * 4000)]
    return made + odd


def test_matches_brute_force(spark, rows):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, start string").repartition(5)
    got = substring_dedup.remove_repeats(docs, SIZE)
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got.collect()), key=repr) == brute(rows, SIZE)


def test_many_groups_give_the_same_result(spark, rows, monkeypatch):
    monkeypatch.setattr(substring_dedup, "GROUP", 500)
    monkeypatch.setattr(substring_dedup, "SLICE", 300)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = substring_dedup.remove_repeats(docs, SIZE)
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got.collect()), key=repr) == brute(rows, SIZE)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert substring_dedup.remove_repeats(docs).count() == 0
