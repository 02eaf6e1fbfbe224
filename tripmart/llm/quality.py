"""Quality rules: plain text counts, then compression bands.

Repetitive text compresses far better than prose, and noise far worse. The
zstandard ratio (compressed size over size) of the whole document and of each
fixed chunk must lie inside a band. Bands depend on length, as short texts
compress less.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tripmart.llm import batches, rolling

SLICE = 4 << 20
_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


@dataclass(frozen=True)
class Bands:
    """Limits of the compression ratio by size in bytes: rows of (from this size on, lowest, highest)."""

    whole: tuple[tuple[int, float, float], ...] = (
        (0, 0.0, 9.9),  # too short to tell
        (100, 0.40, 9.9),  # too short to tell noise
        (200, 0.42, 0.90),
        (1_000, 0.41, 0.72),
        (5_000, 0.39, 0.72),
        (20_000, 0.37, 0.70),
        (100_000, 0.33, 0.70),
    )
    chunk: tuple[float, float] = (0.43, 0.72)
    chunk_bytes: int = 4096
    #: Share of a document's chunks that may lie outside their band.
    bad_chunks: float = 0.1
    level: int = 3


def _counts(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """n_words, word_chars, n_symbols and n_repeat_words of each text."""
    words = rolling.words(part.column("text"))
    before = np.append(0, np.cumsum(words.counts))
    in_text = lambda flags: np.diff(np.append(0, np.cumsum(flags))[before])
    characters = np.append(0, np.cumsum((words.raw & 0xC0) != 0x80))  # UTF-8 bytes that start a code point
    word_chars = in_text(characters[words.end] - characters[words.start])
    symbols = np.append(0, np.cumsum(_IS_SYMBOL[words.raw]))
    n_symbols = in_text(symbols[words.end] - symbols[words.start])

    first, window = words.windows(8)
    text = words.text()
    order = np.lexsort((window, text[first]))
    same = (np.diff(window[order]) == 0) & (np.diff(text[first][order]) == 0)
    again = np.append(False, same) | np.append(same, False)
    cover = np.zeros(len(words.hash) + 1, np.int64)
    hits = first[order][again[: len(order)]]
    np.add.at(cover, hits, 1)
    np.add.at(cover, hits + 8, -1)
    return words.counts, word_chars, n_symbols, in_text(np.cumsum(cover[:-1]) > 0)


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if not (not line or line.isspace())]
    return len(lines) - len(set(lines))


def ratios(text: bytes, bands: Bands, compress) -> tuple[float, float]:
    """The whole text's compression ratio, and the share of its chunks outside their band.

    Where the last chunk would be short, it reaches back into the one before, so
    every byte is judged and one band fits all. A text shorter than a chunk has none.
    """
    if not text:
        return 0.0, 0.0
    low, high = bands.chunk
    whole = len(compress(text)) / len(text)
    last = len(text) - bands.chunk_bytes
    parts = [text[min(i, last) : min(i, last) + bands.chunk_bytes] for i in range(0, len(text), bands.chunk_bytes)] if last >= 0 else []
    return whole, sum(not low <= len(compress(p)) / len(p) <= high for p in parts) / len(parts) if parts else 0.0


def _judge(part: pa.RecordBatch, bands: Bands) -> dict[str, np.ndarray]:
    """All figures and both verdicts for a batch of documents."""
    n_words, word_chars, n_symbols, n_repeat = _counts(part)
    compress = zstandard.ZstdCompressor(level=bands.level).compress
    texts = batches.as_bytes(part.column("text"))
    ratio, bad_chunks = np.array([ratios(t, bands, compress) for t in texts]).T
    limits = np.array(bands.whole)
    low, high = limits[np.searchsorted(limits[:, 0], list(map(len, texts)), side="right") - 1, 1:].T
    failed = (n_words < 20) | (100 * n_repeat > 30 * n_words)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": np.array(list(map(_repeated_lines, texts)), np.int64),
        "n_repeat_words": n_repeat,
        "ratio": ratio,
        "bad_chunks": bad_chunks,
        "base_failed": failed,
        "kept": ~failed & (ratio >= low) & (ratio <= high) & (bad_chunks <= bands.bad_chunks),
    }


SCORES = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, bad_chunks double, base_failed boolean, kept boolean"


def score(docs: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """Applies the rules to every document.

    Returns doc_id, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines, n_repeat_words (words in windows of eight that occur again),
    ratio, bad_chunks, base_failed and kept. A NULL or empty text has no words and
    fails. Repeated rows are each judged alone; other columns are left out.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches.slices(parts, "text", SLICE):
            judged = _judge(part, bands)
            yield pa.record_batch([part.column("doc_id"), *map(pa.array, judged.values())], ["doc_id", *judged])

    return docs.select("doc_id", "text").mapInArrow(run, SCORES)


def keep_good(docs: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """The documents that pass, with all their columns."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches.slices(parts, "text", SLICE):
            yield part.filter(pa.array(_judge(part, bands)["kept"]))

    return docs.mapInArrow(run, docs.schema)
