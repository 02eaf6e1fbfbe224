"""The similarity join against comparing every two documents."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.test_simhash import brute_groups
from tripmart.llm import jaccard_join


def brute_set(text: str | None, size: int = 3) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset([tuple(words[i : i + size]) for i in range(len(words) - size + 1)] or ([tuple(words)] if words else []))


def similar(a: frozenset, b: frozenset, percent: int = 90) -> bool:
    return bool(a) and bool(b) and 100 * len(a & b) >= percent * len(a | b)


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words) + 1)
        words[at : at + rng.choice([0, 1])] = rng.choice([[], [f"n{rng.randrange(9999)}"], ["THE"]])
    return words


def made_texts() -> list[str | None]:
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "é", "Ab", "ab"]
    texts: list[str | None] = [None, "", " \n", "one", "One", "one two", "two one", "one\x0btwo", "a b c", "A B C", "é b c", "É b c"]
    for length in (3, 9, 11, 12, 13, 14, 18, 19, 20, 21, 22, 23, 24, 30, 31, 60, 150, 600, 3000):
        for _ in range(3):
            base = rng.choices(vocabulary, k=length)
            texts += [" ".join(edited(rng, base, e)) for e in (0, 0, 1, 1, 1, 2, max(1, length // 60), max(1, length // 45), length // 30, length // 15)]
    base = rng.choices(vocabulary, k=90)  # many near copies, some too far from most others
    texts += [" ".join(edited(rng, base, rng.randrange(8))) for _ in range(150)]
    return texts


@pytest.mark.parametrize("pieces", [4096, 5])
def test_components(spark, monkeypatch, pieces):
    monkeypatch.setattr(jaccard_join, "PIECE", pieces)
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], "doc_id long, text string, digest string, n int").repartition(5)
    got = jaccard_join.join_similar(docs)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    sets = {i: brute_set(t) for i, t in enumerate(texts)}
    groups = brute_groups(sets, similar)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == {i: (len(s), groups[i]) for i, s in sets.items()}


@pytest.mark.parametrize("percent", [90, 80])
def test_linked_sets_share_a_key(percent):
    rng, sizes = random.Random(percent), jaccard_join.Sizes(percent)
    assert sizes.subsets(sizes.boundary - 1) <= jaccard_join.SCAN_COST * sizes.lists(sizes.boundary - 1)
    for _ in range(300):
        whole = rng.sample(range(1 << 62), rng.choice([*range(8, 34), 100, 700]))
        cut, more = rng.randrange(len(whole) // 5 + 1), rng.randrange(len(whole) // 9 + 1)
        a, b = frozenset(whole), frozenset(whole[cut:] + rng.sample(range(1 << 62), more))
        if a == b or not similar(a, b, percent):
            continue
        # spread small numbers over all bits, as hashes are
        hashes = [np.sort(jaccard_join.rolling.mix(np.array([*s], np.uint64))) for s in (a, b)]
        n = np.array([len(a), len(b)])
        owner = np.repeat([0, 1], n)
        keys = [set(), set()]
        found = [jaccard_join._subset_keys, jaccard_join._part_keys]
        for text, key in itertools.chain.from_iterable(f(owner, np.concatenate(hashes), n, sizes) for f in found):
            for t, k in zip(text.tolist(), key.tolist()):
                keys[t].add(k)
        assert keys[0] & keys[1]


def test_sketches_never_differ_more_than_sets():
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.choice([0, 2, 30, 900]))) for _ in range(40)]
    owner, hashes = jaccard_join._shingles(pa.array(texts), 3)
    bits = np.unpackbits(jaccard_join._sketches(owner, hashes, len(texts)), axis=1)
    sets = [brute_set(t) for t in texts]
    assert np.bincount(owner, minlength=len(texts)).tolist() == [*map(len, sets)]
    for i, j in itertools.combinations(range(len(texts)), 2):
        assert (bits[i] != bits[j]).sum() <= len(sets[i] ^ sets[j])


def test_repeated_and_missing_ids(spark):
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "x y z"), (5, "a b c d"), (7, "X Y Z"), (None, None), (8, None)]
    got = jaccard_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([(None, 2, 5), (5, 2, 5), (5, 1, 5), (5, 2, 5), (7, 1, 5), (None, 0, None), (8, 0, 8)], key=repr)


def test_empty_table(spark):
    assert jaccard_join.join_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_grow_by_new_links(spark):
    from tripmart.llm.components import connected_components, extended_components

    links = lambda pairs: spark.createDataFrame(pairs, "a long, b long")
    first, more = [(1, 2), (5, 6), (8, 9)], [(6, 2), (20, 21), (21, 9)]
    grown = extended_components(connected_components(links(first)), links(more))
    assert sorted(map(tuple, grown.collect())) == [(1, 1), (2, 1), (5, 1), (6, 1), (8, 8), (9, 8), (20, 8), (21, 8)]
