"""Quality counts against a plain model, and verdicts on clear cases."""

from __future__ import annotations

import random
import re
import string

import pytest

from tripmart.llm import quality


def brute(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    made = [" ".join(rng.choices(["a", "é|", "b\n", "<c>", "dd\t", "\n"], k=rng.choice([3, 30, 90]))) for _ in range(80)]
    return [*enumerate([*made, None, "", " \n\x0b", "one", "ab cd " * 3000, "\x85   x\x1cy"])]


def test_counts_match_a_plain_model(spark, rows):
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, kept int").repartition(3)
    got = {r.doc_id: r for r in quality.score(docs).collect()}
    for i, text in rows:
        r, expected = got[i], brute(text) if len(text or "") < 9999 else None
        assert expected is None or (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_bands_reject_repetition_and_noise(spark):
    rng = random.Random(4)
    letters = "etaoinshrdlucmfwypvbgk"
    vocabulary = ["".join(rng.choices(letters, range(len(letters), 0, -1), k=rng.randrange(2, 10))) for _ in range(600)]
    prose = " ".join(rng.choice(vocabulary) for _ in range(900))
    noise = " ".join("".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(300))  # made up: random characters
    stutter = " ".join(w for w in rng.choices(prose.split(), k=60) for _ in range(7))
    rare = ["".join(rng.choices(letters, range(len(letters), 0, -1), k=rng.randrange(2, 10))) for _ in range(3000)]
    long = " ".join(rng.choice(vocabulary if rng.random() < 0.6 else rare) for _ in range(6000))
    partly, at_the_end, short = long + noise[:9000], prose[:4200] + noise[:3000], "no " * 50
    texts = [prose, noise, stutter, long, partly, at_the_end, short]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in quality.keep_good(docs).collect()) == [0, 3]


def test_chunks_cover_every_byte():
    seen, bands = [], quality.Bands(chunk_bytes=10)
    for n in (0, 9, 10, 11, 20, 25):
        seen.clear()
        quality.ratios(bytes(range(n)), bands, lambda part: seen.append(part) or part)
        chunks = seen[1:]
        assert all(len(c) == 10 for c in chunks) and len(chunks) == (-(-n // 10) if n >= 10 else 0)
        assert not chunks or set(b"".join(chunks)) == set(range(n))


def test_empty_table(spark):
    assert quality.score(spark.createDataFrame([], "doc_id long, text string")).count() == 0
