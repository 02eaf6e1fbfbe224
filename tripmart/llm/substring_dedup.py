"""Removing passages that an earlier document already has.

Every window of a fixed number of words gets a Rabin-Karp hash. Spark brings
equal windows together, however far apart their documents are stored, and marks
those that also start in a document with a smaller id. Overlapping marks merge
into the longest intervals, whose words are removed.

Windows travel in packed groups instead of one row each. A window's group is
chosen by the smallest hash among the short word sequences inside it, which
neighbouring windows mostly share, so a passage stays together as one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm import batches, rolling

#: Length of the word sequences that choose a window's group.
ANCHOR = 8
#: Bytes of text hashed at a time, and characters of text whose windows form one group.
SLICE, GROUP = 4 << 20, 16_000_000
LAST_ID = (1 << 63) - 1


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` consecutive values, in log(size) passes."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _runs(document: np.ndarray, word: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Where a new run starts: windows of one document and group that follow each other form a run."""
    new = np.ones(len(word), bool)
    new[1:] = (word[1:] != word[:-1] + 1) | (document[1:] != document[:-1]) | (group[1:] != group[:-1])
    return np.flatnonzero(new)


def _pack(part: pa.RecordBatch, size: int, groups: int) -> Iterator[dict]:
    """The windows of some documents as one row for each group.

    Where several of these documents hold a window, it goes out for the one with
    the smallest id only; for the others it is known to be a repeat, which a row
    with ``known`` says.
    """
    words = rolling.words(part.column("text"))
    first, window = words.windows(size)
    if not len(first):
        return
    anchor = min(ANCHOR, size)
    short = rolling.segment_hash(rolling.prefix_hash(words.hash, 3), np.arange(len(words.hash) - anchor + 1), np.arange(anchor, len(words.hash) + 1), 3)
    group = (_sliding_minimum(short, size - anchor + 1)[first] % np.uint64(groups)).astype(np.int64)
    text = words.text()[first]
    ids, digest = part.column("doc_id").to_numpy(), part.column("digest").to_numpy()
    word = first - (np.cumsum(words.counts) - words.counts)[text]

    order = np.lexsort((ids[text], window))
    ordered, owner = window[order], ids[text][order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    smallest = np.repeat(owner[starts], np.diff(np.append(starts, len(ordered))))
    repeat = np.zeros(len(window), bool)
    repeat[order] = owner > smallest

    for known in (False, True):
        at = np.flatnonzero(repeat == known)
        at = at[np.argsort(group[at], kind="stable")]
        runs = _runs(text[at], word[at], group[at])
        lengths = np.diff(np.append(runs, len(at)))
        edges = np.flatnonzero(np.append(True, np.diff(group[at][runs]) != 0)) if len(at) else []
        for a, b in zip(edges, [*edges[1:], len(runs)]):
            heads = at[runs[a:b]]
            inside = at[runs[a] : runs[b] if b < len(runs) else len(at)]
            yield {
                "part": int(group[heads[0]]),
                "known": known,
                "ids": ids[text[heads]].tobytes(),
                "digests": digest[text[heads]].tobytes(),
                "starts": word[heads].astype(np.int32).tobytes(),
                "lengths": lengths[a:b].astype(np.int32).tobytes(),
                "windows": b"" if known else window[inside].tobytes(),
            }


_PACKED = pa.schema([("part", pa.int64()), ("known", pa.bool_()), *((n, pa.binary()) for n in ("ids", "digests", "starts", "lengths", "windows"))])
_SPANS = pa.schema([("doc_id", pa.int64()), ("digest", pa.int64()), ("start", pa.int32()), ("length", pa.int32())])


def _repeats(table: pa.Table) -> pa.Table:
    """Runs of windows of one group that also start in a document with a smaller id."""
    column = lambda rows, name, kind: np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)
    known, sent = table.filter(table.column("known")), table.filter(pa.compute.invert(table.column("known")))
    ids, digests, starts, lengths = (column(sent, n, k) for n, k in (("ids", np.int64), ("digests", np.int64), ("starts", np.int32), ("lengths", np.int32)))
    window = column(sent, "windows", np.uint64)
    run = np.repeat(np.arange(len(ids)), lengths)
    order = np.argsort(window)
    ordered = window[order]
    edges = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])
    hit = np.zeros(len(window), bool)
    if len(window):
        owner = ids[run[order]]
        hit[order] = owner > np.repeat(np.minimum.reduceat(owner, edges), np.diff(np.append(edges, len(ordered))))
    at = np.flatnonzero(hit)
    word = starts[run[at]] + at - (np.cumsum(lengths) - lengths)[run[at]]
    heads = _runs(run[at], word, np.zeros(len(at)))
    parts = [
        (ids[run[at[heads]]], digests[run[at[heads]]], word[heads], np.diff(np.append(heads, len(at)))),
        tuple(column(known, n, k) for n, k in (("ids", np.int64), ("digests", np.int64), ("starts", np.int32), ("lengths", np.int32))),
    ]
    return pa.table([pa.array(np.concatenate(x)).cast(f.type) for x, f in zip(zip(*parts), _SPANS)], schema=_SPANS)


def _keys(docs: DataFrame) -> DataFrame:
    """Documents with what identifies a row where ids repeat; a NULL id counts as the largest."""
    return docs.select(F.col("doc_id").alias("given_id"), F.coalesce(_long("doc_id"), F.lit(LAST_ID)).alias("doc_id"), F.xxhash64("text").alias("digest"), "text")


def _long(name: str) -> Column:
    return F.col(name).cast("long")


def repeated_windows(docs: DataFrame, size: int = 50) -> DataFrame:
    """Runs of windows that also start in a document with a smaller id.

    Returns doc_id, digest (of the text), start (first word of the first window,
    from 0) and length (number of windows that follow each other).
    """
    keyed = _keys(docs).select("doc_id", "digest", "text")
    groups = max(1, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP)

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches.slices(parts, "text", SLICE):
            if rows := list(_pack(part, size, groups)):
                yield pa.RecordBatch.from_pylist(rows, _PACKED)

    packed = keyed.mapInArrow(pack, "part long, known boolean, ids binary, digests binary, starts binary, lengths binary, windows binary")
    return packed.groupBy("part").applyInArrow(_repeats, "doc_id long, digest long, start int, length int")


def remove_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """Removes every word covered by a window that an earlier document also has.

    Returns doc_id, n_words, n_removed, kept (the other words joined by single
    spaces) and removed (the intervals of removed words, end exclusive). Windows
    are judged on the texts as given. A NULL or empty text has no words; rows
    that share an id never count as earlier than each other, and a row without
    an id counts as the last; other columns are left out.
    """
    spans = repeated_windows(docs, size).groupBy("doc_id", "digest").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    joined = _keys(docs).join(spans, ["doc_id", "digest"], "left").select("given_id", "text", "spans.start", "spans.length")

    def keep(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches.slices(parts, "text", SLICE):
            columns = (part.column(n).to_pylist() for n in ("given_id", "start", "length"))
            rows = [_kept(i, text.split(), s or [], n or [], size) for text, i, s, n in zip(batches.as_bytes(part.column("text")), *columns)]
            yield pa.RecordBatch.from_pylist(rows, _KEPT)

    return joined.mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept string, removed array<struct<start:int,end:int>>")


_KEPT = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string()),
    ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])


def _kept(doc_id: int | None, words: list[bytes], starts: list[int], lengths: list[int], size: int) -> dict:
    """One document without the words that its marked windows cover."""
    removed: list[dict] = []
    for start, length in sorted(zip(starts, lengths)):
        end = start + length + size - 1
        if removed and start <= removed[-1]["end"]:
            removed[-1]["end"] = max(removed[-1]["end"], end)
        else:
            removed.append({"start": start, "end": end})
    kept, at = [], 0
    for span in removed:
        kept += words[at : span["start"]]
        at = span["end"]
    kept += words[at:]
    return {"doc_id": doc_id, "n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode(), "removed": removed}


def digest_kept(cleaned: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the SHA-256 digest of the kept words."""
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
