"""Words of many texts as arrays, and Rabin-Karp hashes of their windows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2 to the 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads a hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def prefix_hash(values: np.ndarray, base: int) -> np.ndarray:
    """Running sums of value times power, from which any segment's hash is a difference."""
    return np.append(np.uint64(0), np.cumsum(values * powers(base, len(values)), dtype=np.uint64))


def segment_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """The polynomial hash of each segment, the same wherever it stands."""
    inverse = powers(pow(base, -1, 1 << 64), len(prefix))
    return mix((prefix[end] - prefix[start]) * inverse[start])


@dataclass
class Words:
    """The words of consecutive texts: byte positions, hashes, and each text's number of words."""

    raw: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    counts: np.ndarray

    def text(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``size`` consecutive words of one text."""
        ends = np.repeat(np.cumsum(self.counts), self.counts)
        first = np.flatnonzero(np.arange(len(self.hash)) + size <= ends)
        return first, segment_hash(prefix_hash(self.hash, _WORD_BASE), first, first + size, _WORD_BASE)


def words(texts: pa.Array) -> Words:
    """Splits texts at ASCII white space (space and 09 to 0D); a NULL text has no words."""
    joined = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n").cast(pa.binary())  # no word spans two texts
    lengths = pc.binary_length(joined).to_numpy().astype(np.int64)
    raw = np.frombuffer(b"".join(joined.to_pylist()), np.uint8)
    inside = ~_SPACE[raw]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    start, end = edges[::2], edges[1::2]
    hashes = segment_hash(prefix_hash(raw.astype(np.uint64) + np.uint64(1), _BYTE_BASE), start, end, _BYTE_BASE)
    counts = np.diff(np.append(0, np.searchsorted(start, np.cumsum(lengths))))
    return Words(raw, start, end, hashes, counts)
