"""Fingerprints, links and components against brute-force models."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash

from tripmart.llm import components, simhash


def brute_print(text: str | None, size: int = 4) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def brute_groups(values: dict, linked) -> dict:
    """The smallest key that each key reaches, by repeated sweeps."""
    root = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(values, 2):
            if root[a] != root[b] and linked(values[a], values[b]):
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    made = [" ".join(rng.choices(["Ab", "cd", "é", "F", "g"], k=rng.choice([0, 1, 3, 4, 40, 300]))) for _ in range(60)]
    near = [t.replace("cd", "CD", 1) + rng.choice(["", " x"]) for t in made for _ in range(2)]
    return [*enumerate([*made, *near, None, "", "\n", "w " * 3000])]


def test_near_duplicates(spark, rows):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, fingerprint string").repartition(4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: brute_print(t) for i, t in rows}
    groups = brute_groups(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i, _ in rows}
    kept = simhash.keep_first(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values())) and kept.columns == docs.columns


@pytest.mark.parametrize("dense", [4096, 3])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, dense):
    rng = random.Random(11)
    centres = [rng.getrandbits(64) for _ in range(30)]
    values = {*centres, 0, (1 << 64) - 1}
    for c in centres:
        for _ in range(12):
            c ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 7)))
            values.add(c)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    monkeypatch.setattr(simhash, "DENSE", dense)
    links = simhash.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 4)
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    expected = brute_groups({v: v % (1 << 64) for v in signed}, lambda a, b: (a ^ b).bit_count() <= 4)
    assert {v: got.get(v, v) for v in signed} == expected


def test_joined_rows_stay_joined():
    assert simhash._join(np.array([0, 1, 2, 3, 3, 5]), np.array([2, 1, 4, 0]), np.array([3, 2, 5, 5])).tolist() == [0] * 6
    rng = random.Random(8)
    for _ in range(300):
        n = rng.randrange(2, 40)
        order = rng.sample(range(n), n)
        chain = [pair for pair in zip(order, order[1:]) if rng.random() < 0.9]
        rng.shuffle(chain)
        labels, cut = np.arange(n), rng.randrange(len(chain) + 1)
        for part in (chain[:cut], chain[cut:]):
            a, b = np.array(part, np.int64).reshape(-1, 2).T
            labels = simhash._join(labels, a, b)
        linked = {*chain, *(pair[::-1] for pair in chain)}
        assert dict(enumerate(labels.tolist())) == brute_groups({i: i for i in range(n)}, lambda a, b: (a, b) in linked)


@pytest.mark.parametrize("rows", [10, 10**7, 10**12])
def test_some_mask_covers_every_four_bits(rows):
    masks = simhash.block_masks(rows, 4)
    for bits in itertools.islice(itertools.combinations(range(64), 4), 0, None, 997):
        assert any(not any(m >> b & 1 for b in bits) for m in masks)


def test_components_of_a_chain(spark):
    edges = [(i + 1, i) for i in range(50)] + [(None, 3), (70, 70), (100, 200), (200, 100)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(51)}, 100: 100, 200: 100}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.keep_first(docs).count() == 0


def test_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (5, "a b c d e"), (None, "x y z q r")], "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).where("component_id is not null and doc_id is not null").collect()) == [(5, 5)]
    assert sorted((r.doc_id, r.text) for r in simhash.keep_first(docs).where("doc_id = 5").collect()) == [(5, "a b c d e")]
    assert [r.text for r in simhash.keep_first(docs).where("doc_id is null").collect()] == ["x y z q r"]


def test_texts_that_share_an_id_are_told_apart(spark):
    rows = [(3, "a b c d e"), (5, "a b c d e"), (5, "x y z q r"), (5, "x y z q r"), (7, "x y z q r"), (None, "m n"), (None, "m n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, simhash.keep_first(docs).collect()), key=repr) == [(3, "a b c d e"), (5, "x y z q r"), (None, "m n")]
