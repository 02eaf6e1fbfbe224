"""Byte-level BPE: encoding texts by ranked merges, and decoding the ids again.

A text is cut into words by the split pattern. Each distinct word is folded
once per batch: its bytes are merged pair by pair in the order of a rank map.
Decoding joins the byte pieces that the ids name.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tripmart.llm import batches, merges

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Marks a piece that opens its text and so has no space before it.
START = "\0"
#: Bytes of text encoded at a time: larger slices repeat fewer words, and take more memory.
SLICE = 8 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: a line holds base64 text and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encodes and decodes texts by one rank map."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.words = regex.compile(pattern).findall
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        rules = [(ranks[t[:i]], ranks[t[i:]], r, r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.merges = merges.Merges(*np.array(rules, np.int64).T)
        by_rank = dict(zip(ranks.values(), ranks))
        pieces = [by_rank.get(r, b"") for r in range(max(by_rank) + 1)]
        self.piece_bytes, self.piece_lengths = np.frombuffer(b"".join(pieces), np.uint8), np.array(list(map(len, pieces)))

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words; a word that is a token itself needs no merging."""
        raw = [w.encode() for w in words]
        whole = np.array([self.ranks.get(r, -1) for r in raw], np.int64)
        lengths = np.where(whole < 0, np.array(list(map(len, raw)), np.int64), 1)
        tokens = np.repeat(whole, lengths)
        tokens[tokens < 0] = self.of_byte[np.frombuffer(b"".join(r for r, one in zip(raw, whole) if one < 0), np.uint8)]
        return self.merges.fold(tokens, lengths)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and each text's number of ids.

        A single space always opens a word of the split pattern, so what stands
        between spaces is encoded once for the whole batch. A text in which
        spaces follow each other is one piece.
        """
        odd = pc.or_(pc.match_substring(texts, "  "), pc.match_substring(texts, START))
        marked = pc.binary_join_element_wise(START, texts, "")
        split = pc.split_pattern(marked.filter(pc.invert(odd)), " ")
        of_piece, pieces = batches.distinct(pa.concat_arrays([split.flatten(), marked.filter(odd)]))
        words = [self.words(p[1:] if p[:1] == START else " " + p) for p in pieces]
        of_word, distinct_words = batches.distinct(pa.array([w for piece in words for w in piece], pa.string()))
        ids, taken = batches.gather(*self._merge(distinct_words), of_word)
        ids, taken = batches.gather(ids, batches.sums(taken, np.array(list(map(len, words)), np.int64)), of_piece)
        odd = odd.to_numpy(zero_copy_only=False)
        n_ids = batches.sums(taken, np.append(pc.list_value_length(split).to_numpy(), np.ones(odd.sum(), np.int64)))
        return batches.gather(ids, n_ids, np.argsort(np.argsort(odd, kind="stable")))

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The bytes of each text, given all texts' ids and each text's number of them."""
        raw, lengths = batches.gather(self.piece_bytes, self.piece_lengths, ids)
        return cut(raw, batches.sums(lengths, counts))


def cut(values: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """The bytes of consecutive segments of ``values``."""
    raw, ends = values.tobytes(), (np.cumsum(counts) * values.itemsize).tolist()
    return [raw[start:end] for start, end in zip([0, *ends], ends)]


@functools.lru_cache(maxsize=2)
def _codec(packed: bytes, pattern: str) -> Codec:
    """One codec per worker process, whose remembered words serve all its tasks."""
    tokens = packed.split(b"\n")
    return Codec({base64.b64decode(t): int(r) for t, r in map(bytes.split, tokens)}, pattern)


def _packed(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read().strip()


def encode(docs: DataFrame, ranks_path: str, pattern: str = PATTERN, decoded: bool = False) -> DataFrame:
    """Returns doc_id, text and ``ids``: an array of the text's token ids.

    With ``decoded``, ``text`` is read back from the ids, so it is what a model trained
    on them sees. A NULL text encodes as an empty one. The rank file is read here and travels
    with the function, so workers need no file. Other columns are left out.
    """
    packed = _packed(ranks_path)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(packed, pattern)
        for part in batches.slices(parts, "text", SLICE):
            ids, counts = codec.encode(pc.fill_null(part.column("text"), ""))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids, pa.int32()))
            text = pa.array(codec.decode(ids, counts), pa.binary()).cast(pa.string()) if decoded else part.column("text")
            yield pa.record_batch([part.column("doc_id"), text, lists], ["doc_id", "text", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, text string, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Returns doc_id and ``decoded``, the bytes that the array ``ids`` stands for; NULL decodes as no bytes."""
    packed = _packed(ranks_path)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(packed, PATTERN)
        for part in parts:
            ids = part.column("ids")
            counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            yield pa.record_batch([part.column("doc_id"), pa.array(codec.decode(ids.flatten().to_numpy(), counts), pa.binary())], ["doc_id", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, decoded binary")


def round_trip(docs: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """Encodes every text, decodes the ids, and returns digests of both, in one pass.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256. A NULL text counts as an empty one,
    repeated rows are each returned, other columns are left out.
    """
    packed = _packed(ranks_path)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(packed, pattern)
        digests = lambda texts: pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())
        for part in batches.slices(parts, "text", SLICE):
            ids, counts = codec.encode(pc.fill_null(part.column("text"), ""))
            columns = [part.column("doc_id"), pa.array(counts, pa.int64()), digests(cut(ids.astype("<u4"), counts)), digests(codec.decode(ids, counts))]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def ranks_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
