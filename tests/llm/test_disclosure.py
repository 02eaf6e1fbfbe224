"""Personal data against Python's own matcher. All addresses, numbers and names are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from tripmart.llm import disclosure, spans


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def brute(text: str | None) -> str:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in checks.items() for m in re.finditer(p, text or "") if ok(m))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(12)
    parts = ["a.b", "@", ".", "x-y", "_", "%", "1", "22", "255", "256", "0007", " ", "-", "+", "(", ")", "4111 1111 1111 1111", "4111111111111111", "5500-0000-0000-0004", "é", "😀", "\n", "+1 (743) 555-3824", "10.2.3.4", "me@site.org"]
    made = ["".join(rng.choices(parts, k=rng.randrange(0, 25))) for _ in range(2500)]
    long = ["1 " * 20_000, "a" * 60_000 + "@", "7" * 60_000, "a@b" + ".c" * 20_000, "+1" + "2 " * 9000]
    return [*enumerate([*made, *long, None, "", "a@b.cc@d.ee", "a@b-c.d_x@y.zz"])]


def test_matches_pythons_matcher(spark, rows):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, spans int").repartition(8)
    found = disclosure.find(docs)
    got = dict(found.select("doc_id", spans.joined(found["spans"])).collect())
    assert len(got) == len(rows)
    assert not {i: (t[:200], got[i][:200], brute(t)[:200]) for i, t in rows if t and got[i] != brute(t)}


@pytest.mark.parametrize("broadcast", [20_000, 0])
def test_words_that_give_an_entity_away(spark, monkeypatch, broadcast):
    monkeypatch.setattr(disclosure, "BROADCAST_TERMS", broadcast)
    rng = random.Random(1)
    common = ["people", "write", "about", "their", "garden", "every", "morning"]
    filler = lambda: " ".join(rng.choices(common, k=12))
    rows = [(i, f"{filler()} Zorbleton can be reached at kim@home.org {filler()}") for i in range(8)]
    rows += [(i, f"{filler()} office at desk{i}@work.org, {filler()}") for i in range(8, 200)]
    rows += [(200, "Nobody saw zorbleton again."), (201, "Zorbletons are birds."), (202, None), (203, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [s.match for s in r.spans if s.kind == "term"] for r in disclosure.find(docs).collect()}
    assert all("Zorbleton" in found[i] for i in range(8)) and found[200] == ["zorbleton"]
    assert not any(found[i] for i in range(8, 204) if i != 200)
    clean = {r.doc_id: r.text for r in disclosure.sanitized(docs).collect()}
    assert clean[200] == "Nobody saw [term] again." and "[email]" in clean[3] and clean[201] == rows[201][1] and clean[202] is None


def test_copies_do_not_count_as_evidence(spark):
    docs = spark.createDataFrame([(i, "Quillibert answers at kim@home.org today") for i in range(50)] + [(i, "plain text") for i in range(50, 500)], "doc_id long, text string")
    assert {s.kind for r in disclosure.find(docs).collect() for s in r.spans} == {"email"}


def test_copied_documents_still_yield_a_term(spark):
    places = ["by the river", "near our school", "behind that church"]
    whole = [f"{p} Quillibert answers at kim@home.org {p}" for p in places for _ in range(3)]
    quoted = [f"Vandermole answers {p} at lee@home.org, {p} {'and so on ' * 9} {i}" for p in places for i in range(3)]
    docs = spark.createDataFrame([*enumerate([*whole, *quoted, *(f"plain text {i}" for i in range(400))])], "doc_id long, text string")
    found = {r.doc_id: {s.match for s in r.spans if s.kind == "term"} for r in disclosure.find(docs).collect()}
    assert all("Quillibert" in found[i] for i in range(9)) and all("Vandermole" in found[i] for i in range(9, 18))
    assert not any(found[i] for i in range(18, 418))


def test_empty_table(spark):
    assert disclosure.find(spark.createDataFrame([], "doc_id long, text string")).count() == 0
