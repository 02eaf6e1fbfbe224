"""Helpers for functions that Spark runs over Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each holds about ``size`` bytes of ``column``, and one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; NULL reads as an empty text."""
    return pc.fill_null(column, "").cast(pa.binary()).to_pylist()


def distinct(values: pa.Array) -> tuple[np.ndarray, list]:
    """The distinct values, and for each value its place among them."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary.to_pylist()


def gather(values: np.ndarray, lengths: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Joins segments of ``values``: those numbered ``which``, given all segments' lengths.

    Returns the joined values and the length of each segment taken.
    """
    starts, taken = np.cumsum(lengths) - lengths, lengths[which]
    at = np.repeat(starts[which] - (np.cumsum(taken) - taken), taken)
    return values[at + np.arange(len(at))], taken


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each of the consecutive segments with these lengths."""
    ends = np.cumsum(lengths)
    total = np.append(0, np.cumsum(values))
    return total[ends] - total[ends - lengths]
