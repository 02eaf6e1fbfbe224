"""Token counts against the vocabulary's own library."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from tripmart.llm import token_counts

#: Letters whose lower case, composition or class decide how a text is split.
PARTS = [
    " ", "\n", " ", "​", "a", "The", "ING", "'s", "'LL", "é", "é", "́", "İ", "ß", "Σ", "ΟΔΟΣ", "ǅ",
    "汉字", "한", "ᄒ", "ᅡ", "ᆫ", "🙂", "👩‍🔬", "\U0001d518", "7", "٣", "½", "...", "_", "!",
    "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|", "|>", "\0", "�",
]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    mixed = ["".join(rng.choices(PARTS, k=rng.randrange(1, 40))) for _ in range(3000)]
    long = ["ab" * 20_000, " " * 30_000, "Word by word " * 20_000, "".join(rng.choices("abcdefgh", k=20_000))]
    return [None, "", " ", *mixed, *long, *mixed[:20]]


def test_counts_equal_the_library(spark, texts):
    path = token_counts.tokenizer_file()
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string").repartition(3)
    got = token_counts.count_tokens(docs, path, limit=30).collect()
    wrong = {r.doc_id: (texts[r.doc_id], r.n_tokens, want[r.doc_id]) for r in got if (r.n_bytes, r.n_tokens) != want[r.doc_id]}
    assert not wrong and len(got) == len(texts)
    assert all(r.over_limit == (r.n_tokens > 30) for r in got)


def test_whole_words_are_proven_not_assumed():
    """A vocabulary string that the merges never reach as a whole isn't taken as one token."""
    letters = token_counts.byte_letters()
    names = [*letters, *(c + "</w>" for c in letters), "ab", "bc</w>", "abc</w>"]
    vocabulary = {name: i for i, name in enumerate(names)}
    parts = vocabulary, [("b", "c</w>"), ("a", "b"), ("ab", "c</w>")], "</w>", r"\S+", ["<|end|>"]
    whole = token_counts.prove_whole(token_counts.Counter(*parts, frozenset()), vocabulary)
    assert "bc" in whole and "a" in whole and "abc" not in whole


def test_empty_table_and_missing_ids(spark):
    path = token_counts.tokenizer_file()
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()) == [(0, 2), (0, 2), (1, 0)]
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0
