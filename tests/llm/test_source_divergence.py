"""Divergence of sources against direct sums over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tripmart.llm import source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(rows: list[tuple], least: int, top: int) -> set[tuple]:
    """All rows of the result, from dense shares of every term in every source."""
    used, held, counts = defaultdict(set), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((t or "", la or "", so or "") for t, la, so in rows):
        terms = TERM.findall(text.translate(UPPER))
        used[lang].add(source)
        held[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = set()
    for lang, sources in used.items():
        kept = [t for t, n in held[lang].items() if n >= least]
        shares = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}
        gap = lambda p, q: (p - q) ** 2 // q
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        p = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(t, sum(gap(p[s][k], p[t][k]) for k in kept)) for t in sources if t != s]
            terms = [(k, gap(p[s][k], whole[k])) for k in kept if counts[lang, s][k] and p[s][k] > whole[k]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:limit]
                out |= {(lang, s, part, item, value, i) for i, (item, value) in enumerate(ranked, 1)}
    return out


def made_rows() -> list[tuple]:
    rng = random.Random(4)
    words = ["The", "the", "THE", "É", "é", "x1y", "_a-b", "ß", "日本", " z", "it's", *(f"w{chr(97 + i)}" for i in range(26)), *(f"q{chr(97 + i)}É" for i in range(20))]
    rows = []
    for _ in range(150):
        source = rng.choice(["s1", "s2", "S3", None, "", "é"])
        lang = rng.choice(["en", "de", None])
        weights = [1 + 5 * (hash((source or "").encode()[:1] == w.encode()[:1]) % 3) for w in words]
        rows.append((" ".join(rng.choices(words, weights, k=rng.choice([0, 3, 60, 400]))), lang, source))
    return [*rows, rows[0], rows[1], (None, "en", "s1"), ("1 2 3", "xx", "only"), ("alone", "xx", "other"), ("word " * 20_000, "en", "s2")]


@pytest.mark.parametrize("block_rows", [500_000, 40])
def test_all_values(spark, monkeypatch, block_rows):
    monkeypatch.setattr(source_divergence, "BLOCK_ROWS", block_rows)
    rows = made_rows()
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, source string, n int, term string").repartition(3)
    got = source_divergence.divergence(docs, least=3, top=7)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == brute(rows, 3, 7)


def test_partial_counts_add_up(spark, monkeypatch):
    docs = spark.createDataFrame([(t, "en", s) for s in ("a", "b") for t in ("x y x", "y Z", "é x")] * 40, "text string, lang string, source string").coalesce(1)
    whole = {r.term: sorted(map(tuple, r.uses)) for r in source_divergence.term_counts(docs).collect()}
    assert whole == {"x": [("a", 120), ("b", 120)], "y": [("a", 80), ("b", 80)], "z": [("a", 40), ("b", 40)], "é": [("a", 40), ("b", 40)]}
    monkeypatch.setattr(source_divergence, "SLICE", 10)
    monkeypatch.setattr(source_divergence, "GATHERED", 5)
    assert {r.term: sorted(map(tuple, r.uses)) for r in source_divergence.term_counts(docs).collect()} == whole


def test_shares_of_large_counts():
    counts, totals = np.array([1, 7, 10**15 - 1, 10**15, 3]), np.array([10**15, 9, 10**15, 10**15, 3])
    assert source_divergence.share(counts, totals).tolist() == [1 + 10**9 * int(c) // int(t) for c, t in zip(counts, totals)]


def test_empty_table(spark):
    assert source_divergence.divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
