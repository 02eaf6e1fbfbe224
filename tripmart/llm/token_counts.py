"""Counting the tokens of a word-level BPE vocabulary without encoding most words.

Before the job starts, every vocabulary string that ends a word is folded by the
merge list once. Those that come out as one token are proven whole: wherever such
a word occurs, it counts as one. Only other words are merged.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame

from tripmart.llm import batches, merges
#: Bytes of text counted at a time: larger slices repeat fewer words, and take more memory.
SLICE = 12 << 20


def newer_letters() -> re.Pattern:
    """Code points that this interpreter's Unicode tables lack or that lie outside the first plane.

    The tokenizer's library may know them as letters or digits, so it splits the pieces that hold them.
    """
    lacking = [chr(c) for c in range(0x10000) if unicodedata.category(chr(c)) == "Cn"]
    return re.compile("[" + re.escape("".join(lacking)) + "\U00010000-\U0010ffff]")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Counter:
    """Counts a text's tokens as the vocabulary's own tokenizer does."""

    def __init__(self, vocabulary: dict[str, int], rules: list[tuple[str, str]], suffix: str, pattern: str, special: list[str], whole: frozenset[str]):
        letters = byte_letters()
        self.suffix, self.whole = suffix, whole
        self.inner = np.array([vocabulary[c] for c in letters])
        self.last = np.array([vocabulary[c + suffix] for c in letters])
        sides = np.array([(vocabulary[a], vocabulary[b], i, vocabulary[a + b]) for i, (a, b) in enumerate(rules)])
        self.merges = merges.Merges(*sides.T)
        self.words = regex.compile(pattern).findall
        self.split = tokenizers.pre_tokenizers.Split(tokenizers.Regex(pattern), "removed", invert=True)
        self.normal = tokenizers.normalizers.Sequence([tokenizers.normalizers.NFC(), tokenizers.normalizers.Lowercase()])
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))))
        self.newer = newer_letters()

    def merged(self, words: list[bytes]) -> np.ndarray:
        """The number of tokens that merging leaves of each word."""
        raw, lengths = np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words], np.int64)
        tokens, ends = self.inner[raw], np.cumsum(lengths) - 1
        tokens[ends] = self.last[raw[ends]]
        return self.merges.fold(tokens, lengths)[1]

    def _words(self, text: str) -> list[str]:
        if text.isascii():
            return self.words(text.lower())
        if "Σ" in text or self.newer.search(text):  # str.lower() treats a final sigma by its place in the word
            return [w for w, _ in self.split.pre_tokenize_str(self.normal.normalize_str(text))]
        return self.words(unicodedata.normalize("NFC", text).lower())

    def count(self, texts: pa.Array) -> np.ndarray:
        """Each text's tokens. No token spans a space, so what stands between spaces is counted once for the whole batch."""
        split = pc.split_pattern(texts, " ")
        of_piece, pieces = batches.distinct(split.flatten())
        special = np.array([len(self.special.findall(p)) if "<|" in p else 0 for p in pieces], np.int64)
        words = [[w for part in self.special.split(p) for w in self._words(part)] if n else self._words(p) for p, n in zip(pieces, special)]
        of_word, distinct_words = batches.distinct(pa.array([w for piece in words for w in piece], pa.string()))
        merged = np.array([w not in self.whole for w in distinct_words], bool)
        counts = np.ones(len(merged), np.int64)
        counts[merged] = self.merged([w.encode() for w, rest in zip(distinct_words, merged) if rest])
        of_pieces = special + batches.sums(counts[of_word], np.array(list(map(len, words)), np.int64))
        return batches.sums(of_pieces[of_piece], pc.list_value_length(split).to_numpy())


def prove_whole(counter: Counter, vocabulary: dict[str, int]) -> frozenset[str]:
    """Words that the merges turn into one token, each proven by merging it."""
    back, words = {letter: byte for byte, letter in enumerate(byte_letters())}, []
    for token in vocabulary:
        letters = token.removesuffix(counter.suffix)
        if letters and letters != token and all(c in back for c in letters):
            words.append(bytes(back[c] for c in letters))
    counts = counter.merged(words)
    # a token that holds part of a letter never stands alone in a text
    return frozenset(w.decode(errors="ignore") for w, n in zip(words, counts) if n == 1) - {""}


@functools.lru_cache(maxsize=2)
def load(path: str) -> tuple:
    """What a counter needs from a tokenizer file, with the proven words."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    rules = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    parts = model["vocab"], rules, model["end_of_word_suffix"], pattern, [t["content"] for t in spec["added_tokens"]]
    return *parts, prove_whole(Counter(*parts, frozenset()), model["vocab"])


_counters: dict[str, Counter] = {}


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit for every document.

    A NULL text counts as an empty one; other columns are ignored. The file is
    read here and its content travels with the function.
    """
    spec = load(tokenizer_path)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.get(tokenizer_path) or _counters.setdefault(tokenizer_path, Counter(*spec))
        for part in batches.slices(parts, "text", SLICE):
            texts = pc.fill_null(part.column("text"), "")
            counts = counter.count(texts)
            yield pa.record_batch(
                [part.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(counts > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
