"""Secrets against Python's own matcher. All credentials here are made up for the test."""

from __future__ import annotations

import random
import re
import time

import pytest

from tripmart.llm import secret_scan, spans

ASSIGN = re.compile(r"""(?ia:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def brute(text: str | None) -> list[str]:
    text, found = text or "", []
    found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return [f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(9)
    parts = ["password", "API_KEY", "apikey", "Token", "secret", ":", "=", " ", '"', "'", "ab12cd34", "x.y", "AKIA", "ABCDEFGH1234", "QZ", "0123456789abcdef", "deadbeef", "é", "\n", "😀", "ſecret=aaaaaaaaa", "-", ";"]
    made = ["".join(rng.choices(parts, k=rng.randrange(0, 30))) for _ in range(1500)]
    return [*enumerate([*made, None, "", "token: secret: abcdefgh123", "a" * 50_000, "token=" * 3000, "0" * 31, "0" * 32])]


def test_matches_pythons_matcher(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, spans int, row string").repartition(4)
    scanned = secret_scan.scan(docs, secret_scan.BASE)
    got = dict(scanned.select("doc_id", spans.joined(scanned["spans"])).collect())
    wrong = {i: (t, got[i]) for i, t in rows if got[i] != ",".join(brute(t))}
    assert not wrong
    clean = secret_scan.redact(docs)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert all(texts[i] == t for i, t in rows if not brute(t)) and not any("AKIAABCDEFGH1234" in (t or "") for t in texts.values())


def test_more_formats(spark):
    texts = ["-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "q1" * 18, "xoxb-1234567890-ab", "eyJ" + "a" * 12 + ".eyJ" + "b" * 12 + "." + "c" * 12]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert [[s.kind for s in r.spans] for r in secret_scan.scan(docs).orderBy("doc_id").collect()] == [["private_key"], ["code_host"], ["chat"], ["web_token"]]


def test_whole_keys_and_long_tokens_are_redacted(spark):
    # made up for the test: random letters in the form of keys and tokens
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("ABCxyz0189", k=n))
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body = "\n".join([*(letters(64) for _ in range(2000)), letters(22) + "=="])
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    flat = body.replace("\n", " ")
    texts = {
        f"see {begin}\n{body}\n{end} there": "see [private_key] there",
        f"{begin}\n{headers}{body}\n{end}\n{begin}\n{body}\n{end}": "[private_key]\n[private_key]",
        f"{begin}\r\n{headers}{body}\nand so on": "[private_key]\nand so on",
        '{"key": "' + f"{begin}\n{body}\n".replace("\n", "\\n") + '"}': '{"key": "[private_key]\\n"}',
        f"{begin} {flat[:6510]}": "[private_key]",
        f"{begin}\n{body}\n{begin}\n{body}\n{end}.": "[private_key]\n[private_key].",
        f"The line {begin} starts a key.": "The line [private_key] starts a key.",
        f"a eyJ{letters(5000)}.eyJ{letters(90_000)}.{letters(3000)} b": "a [web_token] b",
        f"xoxb-{letters(400)} ghp_{letters(80)}": "[chat] [code_host]",
    }
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert [r.text for r in secret_scan.redact(docs, secret_scan.MORE).orderBy("doc_id").collect()] == [*texts.values()]


def test_trigram_queries():
    assert secret_scan.trigram_query("[0-9a-f]+") == []
    assert secret_scan.trigram_query("AKIA[A-Z0-9]+") == [{frozenset({"aki", "kia"})}]
    assert secret_scan.required_texts(secret_scan.BASE[0].pattern)[0] == {"password", "passwd", "secret", "token", "apikey", "api_key"}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert secret_scan.scan(docs).count() == 0 and secret_scan.redact(docs).count() == 0


def test_texts_with_very_many_matches(spark):
    text = "é 0123456789abcdef0123456789abcdef;" * 60_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.monotonic()
    scanned = secret_scan.scan(docs, secret_scan.BASE)
    (found,) = scanned.select(spans.joined(scanned["spans"])).first()
    assert found == ",".join(f"hex:{i * 35 + 2}:{i * 35 + 34}" for i in range(60_000))
    assert secret_scan.redact(docs, secret_scan.BASE).first().text == "é [hex];" * 60_000
    assert time.monotonic() - began < 120  # adding matches to one list would take hours
