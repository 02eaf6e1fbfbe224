"""Byte-level BPE against the library that the rank files are made for."""

from __future__ import annotations

import hashlib
import os
import random
import struct

import pytest
import tiktoken

from tripmart.llm import byte_bpe

#: Letters, marks and white space whose neighbours decide where the split pattern cuts.
PARTS = [
    " ", "  ", "\n", "\t", "\r\n", " ", " ", "﻿", "\0", "a", "The", "ing", "'s", "'S", "é", "é", "ß",
    "汉字", "🙂", "👩‍🔬", "7", "٣", "½", "...", "_", "<|endoftext|>",
]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    mixed = ["".join(rng.choices(PARTS, k=rng.randrange(1, 40))) for _ in range(1500)]
    long = ["ab" * 40_000, " " * 30_000, "x y " * 50_000, "".join(rng.choices("abcdefgh", k=50_000))]
    return [None, "", " ", "\0", "\0 a", *mixed, *long, *mixed[:20]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, ids string, n_tokens int").repartition(3)


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def ranks_path(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def expected(texts, ranks_path) -> dict[int, list[int]]:
    library = tiktoken.Encoding("ranks", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks_path), special_tokens={})
    return {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}


def test_ids_equal_the_library(docs, ranks_path, expected):
    encoded = byte_bpe.encode(docs, ranks_path)
    assert encoded.columns == ["doc_id", "text", "ids"]
    assert {r.doc_id: r.ids for r in encoded.collect()} == expected


def test_decoding_returns_the_bytes(docs, texts, ranks_path):
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks_path), ranks_path).collect()
    assert {r.doc_id: bytes(r.decoded) for r in decoded} == {i: (t or "").encode() for i, t in enumerate(texts)}


def test_text_read_back_from_the_ids(docs, texts, ranks_path):
    encoded = byte_bpe.encode(docs, ranks_path, decoded=True)
    assert {r.doc_id: r.text for r in encoded.collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_digests(docs, texts, ranks_path, expected):
    sha = lambda raw: hashlib.sha256(raw).hexdigest()
    want = {i: (len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha((texts[i] or "").encode())) for i, ids in expected.items()}
    assert {r[0]: tuple(r)[1:] for r in byte_bpe.round_trip(docs, ranks_path).collect()} == want


def test_empty_table_and_missing_ids(spark, docs, ranks_path):
    assert byte_bpe.encode(docs.limit(0), ranks_path).count() == 0 and byte_bpe.round_trip(docs.limit(0), ranks_path).count() == 0
    odd = spark.createDataFrame([(None, "a"), (None, "a"), (1, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, len(r.ids)) for r in byte_bpe.encode(odd, ranks_path).collect()) == [(0, 1), (0, 1), (1, 0)]
    nothing = spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")
    assert [bytes(r.decoded) for r in byte_bpe.decode(nothing, ranks_path).collect()] == [b""]
