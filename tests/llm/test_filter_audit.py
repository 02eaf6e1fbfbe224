"""The filter audit against applying every order to every document."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

from tripmart.llm import filter_audit


def brute_masks(rows: list[tuple]) -> list[set]:
    """Filters that each (doc_id, text, source) fails."""
    out = []
    for i, text, _ in rows:
        text = text or ""
        words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in rows),
        }
        out.append({f for f, failed in fails.items() if failed})
    return out


def brute_audit(rows: list[tuple], good: set, toxic: set) -> dict:
    """Every figure by applying each order to each document."""
    masks, out, shares = brute_masks(rows), {}, {}
    for order in map("".join, itertools.permutations("ABCDE")):
        for part in {s or "" for _, _, s in rows}:
            left = [(i, m) for (i, _, s), m in zip(rows, masks) if (s or "") == part]
            every = list(left)
            for step, f in enumerate(order, 1):
                gone = [x for x in left if f in x[1]]
                left = [x for x in left if f not in x[1]]
                fails = sum(f in m for _, m in every)
                shares[part, f] = shares.get((part, f), 0) + len(gone)
                out[part, order, step] = (
                    len(left), len(gone), fails - len(gone), sum(m == {f} for _, m in every),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                )
    return {(p, o, s): (*v, shares[p, o[s - 1]]) for (p, o, s), v in out.items()}


def made_rows() -> list[tuple]:
    rng = random.Random(5)
    words = ["a", "Bé", "c#", "dd", "EEE", " x", "f", "g", *(f"w{i}" for i in range(90))]
    texts = [" ".join(rng.choices(words[: rng.choice([3, 8, 98])], k=rng.choice([1, 40, 49, 50, 80, 300]))) for _ in range(60)]
    texts += [rng.choice(texts) for _ in range(25)] + [None, "", "\n\t", "A" * 5000 + " |"]
    rows = [(i, t, rng.choice(["s", "t", None, ""])) for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[70], (None, texts[0], "t"), (None, texts[0], "s"), (7, "other words", "s")]


def test_every_order(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, source string, failed string, n int").repartition(3)
    marks = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 80, 2)] + [(1, 1, 0), (1, 0, 1), (2, None, None), (None, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    got = filter_audit.interactions(filter_audit.failures(docs), labels)
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    found = [tuple(r) for r in got.collect()]
    good, toxic = ({i for i, *m in marks if i is not None and m[k] == 1} for k in (0, 1))
    assert len(found) == 3 * 600 and {r[:3]: r[3:] for r in found} == brute_audit(rows, good, toxic)


def test_shares_are_means_over_all_orders():
    rng = random.Random(1)
    for players in (2, 3, 5):
        value = [0, *(rng.randrange(100) for _ in range((1 << players) - 1))]
        for i, weights in enumerate(filter_audit.shapley_weights(players)):
            orders = list(itertools.permutations(range(players)))
            before = [sum(1 << j for j in order[: order.index(i)]) for order in orders]
            assert sum(w * v for w, v in zip(weights, value)) == Fraction(sum(value[b | 1 << i] - value[b] for b in before), len(orders))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.interactions(filter_audit.failures(docs), labels).count() == 0
    one = spark.createDataFrame([(1, None, None)], docs.schema)
    assert filter_audit.interactions(filter_audit.failures(one), labels).where("part = '' and unique_fails = 1").count() == 120
