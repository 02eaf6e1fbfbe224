"""How the word use of a language's sources differs, in exact integers.

Every source of a language has a smoothed share for each term that the language
keeps. Two sources differ by the sum, over all terms, of the squared difference of
their shares over the other's share. The index is ordered by term and holds which
sources use it, how often. Each source then goes through its own terms once and adds
up, in an array with one place for each other source, what the uses in common change.
So pairs of uses are never written out. Terms that one or both sources lack have the
same share everywhere in that source; they are added from a table of how many terms
a source uses how often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm import batches
from tripmart.llm.stored import checkpointed

SLICE = 8 << 20
#: Rows of counts that a task gathers before it adds up equal ones, and entries of the index in one block.
GATHERED, BLOCK_ROWS = 1_500_000, 500_000
#: Shares are in units of one part in UNIT.
UNIT = 1_000_000_000

_BYTES = np.arange(256)
_IN_TERM = ((_BYTES | 0x20) >= ord("a")) & ((_BYTES | 0x20) <= ord("z")) | (_BYTES >= 0x80)
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)
_GROUP = ["lang", "source", "term"]


def _terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All terms of the texts, in order, and the number of the text that each stands in."""
    joined = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n").cast(pa.binary())  # no term spans two texts
    raw = np.frombuffer(b"".join(joined.to_pylist()), np.uint8)
    inside = _IN_TERM[raw]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    ends = np.cumsum(pc.binary_length(joined).to_numpy().astype(np.int64))
    offsets = np.append(0, np.cumsum(edges[1::2] - edges[::2])).astype(np.int32)
    terms = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(_LOWER[raw[inside]]))
    return np.searchsorted(ends, edges[::2], side="right"), terms


def _counted(part: pa.RecordBatch) -> pa.Table:
    """For each language, source and term of the texts: occurrences and documents."""
    owner, terms = _terms(part.column("text"))
    numbers, names = batches.distinct(terms)
    groups = list(zip(*(pc.fill_null(part.column(c), "").to_pylist() for c in _GROUP[:2])))
    labels = list(dict.fromkeys(groups))
    group = np.array([*map({g: i for i, g in enumerate(labels)}.get, groups)], np.int64)
    # equal terms of one document first, then equal terms of one group
    width = max(1, len(names))
    in_doc, uses = np.unique(owner * width + numbers, return_counts=True)
    key, at = np.unique(group[in_doc // width] * width + in_doc % width, return_inverse=True)
    n = np.bincount(at, uses, len(key)).astype(np.int64)  # far below 2 to the 53, so exact
    take = lambda i: pa.array([g[i] for g in labels], pa.string()).take(pa.array(key // width))
    return pa.table([take(0), take(1), pa.array(names, pa.string()).take(pa.array(key % width)), n, np.bincount(at, minlength=len(key))], [*_GROUP, "n", "docs"])


def _added(tables: list[pa.Table]) -> pa.Table:
    """One table in which each language, source and term has one row."""
    return pa.concat_tables(tables).group_by(_GROUP).aggregate([("n", "sum"), ("docs", "sum")]).select([*_GROUP, "n_sum", "docs_sum"]).rename_columns([*_GROUP, "n", "docs"])


def term_counts(docs: DataFrame, least: int = 3) -> DataFrame:
    """The index: lang, term and ``uses``, an array of source and n, for terms in at least ``least`` documents of the language.

    Terms are runs of letters and of characters beyond ASCII, with A to Z in lower case.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for part in batches.slices(parts, "text", SLICE):
            held.append(_counted(part))
            if sum(map(len, held)) > GATHERED:
                held = [_added(held)]
                if len(held[0]) > GATHERED // 2:
                    yield from held.pop().to_batches(100_000)
        if held:
            yield from _added(held).to_batches(100_000)

    counts = docs.select("text", *_GROUP[:2]).mapInArrow(run, "lang string, source string, term string, n long, docs long")
    counts = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    index = counts.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("uses"), F.sum("docs").alias("docs"))
    return index.where(F.col("docs") >= least).select("lang", "term", "uses")


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * count / total), for 0 < count <= total < 2 to the 53, by long division without overflow."""
    whole, rest = np.divmod(count, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return whole + 1


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _differences(term: np.ndarray, source: np.ndarray, p: np.ndarray, none: np.ndarray, n_terms: int) -> np.ndarray:
    """What each source (row) differs from each other (column) over the terms of one block.

    ``term``, ``source`` and ``p`` describe the uses, ordered by term; ``none`` is each
    source's share of a term that it doesn't use.
    """
    sources = len(none)
    uses = np.bincount(term, minlength=n_terms)
    begin = np.cumsum(uses) - uses
    by_source = np.argsort(source, kind="stable")
    bounds = np.searchsorted(source[by_source], np.arange(sources + 1))
    used = np.diff(bounds)
    # how many terms have a share in a source, for the terms that the other source lacks
    held, times = np.unique(np.stack([source, p]), axis=1, return_counts=True)
    out = np.zeros((sources, sources), np.int64)
    for s in range(sources):
        row, base = out[s], _gap(none[s], none)
        mine = by_source[bounds[s] : bounds[s + 1]]
        np.add.at(row, held[0], times * (_gap(none[s], held[1]) - base[held[0]]))
        row += n_terms * base
        values, repeats = np.unique(p[mine], return_counts=True)
        for at in range(0, len(values), 4096):
            v, r = values[at : at + 4096, None], repeats[at : at + 4096, None]
            row += (r * (_gap(v, none[None]) - base)).sum(0)
        for at in range(0, used[s], 50_000):
            own = mine[at : at + 50_000]
            lengths = uses[term[own]]
            which = np.repeat(begin[term[own]] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
            peer, theirs, ours = source[which], p[which], np.repeat(p[own], lengths)
            np.add.at(row, peer, _gap(ours, theirs) - _gap(none[s], theirs) - _gap(ours, none[peer]) + base[peer])
    return out


def _audit_block(top: int):
    def run(uses: pa.Table, totals: pa.Table) -> pa.Table:
        kinds = {"lang": pa.string(), "source": pa.string(), "part": pa.string(), "item": pa.string(), "value": pa.int64()}
        if not len(uses):
            return pa.table({c: pa.array([], t) for c, t in kinds.items()})
        names = totals["source"].combine_chunks()
        total = totals["total"].to_numpy()
        uses = uses.sort_by("term")
        numbers, terms = batches.distinct(uses["term"].combine_chunks())
        source = pc.index_in(uses["source"].combine_chunks(), names).to_numpy().astype(np.int64)
        numbers, p = numbers.astype(np.int64), share(uses["n"].to_numpy() + 1, total[source])
        between = _differences(numbers, source, p, share(np.ones_like(total), total), len(terms))
        s, t = np.nonzero(~np.eye(len(names), dtype=bool))
        q = uses["q"].to_numpy()
        value = np.where(p > q, _gap(p, q), -1)
        order = np.lexsort((numbers, -value, source))  # terms are in the order of their bytes
        place = np.arange(len(order)) - np.searchsorted(source[order], source[order])
        best = order[(place < top) & (value[order] >= 0)]
        lang = uses["lang"][0].as_py()
        return pa.table([
            pa.array([lang] * (len(s) + len(best)), pa.string()),
            names.take(pa.array(np.concatenate([s, source[best]]))),
            pa.array(["pair"] * len(s) + ["term"] * len(best), pa.string()),
            pa.concat_arrays([names.take(pa.array(t)), uses["term"].combine_chunks().take(pa.array(best))]),
            pa.array(np.concatenate([between[s, t], value[best]])),
        ], list(kinds))

    return run


def divergence(docs: DataFrame, least: int = 3, top: int = 200) -> DataFrame:
    """Compares the sources of each language with each other, and with the language.

    ``docs`` has text, lang and source; NULL reads as ''. Returns lang, source, part,
    item, value and rank. In part ``pair``, items are all other sources of the language
    and values sum, over all kept terms, floor((p - q)^2 / q) of both shares. In part
    ``term``, items are the ``top`` terms that the source uses more than the language
    does. Shares are 1 + floor(10^9 * (count + 1) / (all counts + kept terms)). Ranks go
    by falling value, then by the item's bytes. Sources without kept terms are compared
    too. Repeated rows count as further documents; an empty table gives no rows.
    """
    index = checkpointed(term_counts(docs, least))
    entries = index.select("lang", "term", F.explode("uses").alias("use"), F.aggregate("uses", F.lit(0).cast("long"), lambda a, u: a + u["n"]).alias("in_lang"))
    entries = entries.select("lang", "term", "use.source", "use.n", "in_lang")
    groups = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in _GROUP[:2])).distinct()
    kept = index.groupBy("lang").agg(F.count("*").alias("kept"))
    used = entries.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    totals = groups.join(kept, "lang").join(used, _GROUP[:2], "left").fillna(0, ["n"]).withColumn("total", F.col("n") + F.col("kept"))
    totals = checkpointed(totals.select("lang", "source", "n", "kept", "total"))
    languages = totals.groupBy("lang").agg((F.sum("n") + F.first("kept")).alias("lang_total"))

    blocks = max(1, entries.count() // BLOCK_ROWS)
    # decimals hold the product exactly at any count
    q = F.expr(f"1L + CAST(CAST({UNIT} * CAST(in_lang + 1 AS DECIMAL(24, 0)) AS DECIMAL(38, 0)) DIV lang_total AS LONG)")
    dealt = entries.join(languages, "lang").select("lang", "term", "source", "n", q.alias("q"), F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
    every_block = totals.select("lang", "source", "total", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"))
    found = dealt.groupBy("lang", "block").cogroup(every_block.groupBy("lang", "block")).applyInArrow(_audit_block(top), "lang string, source string, part string, item string, value long")
    found = checkpointed(found)

    peers = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source <> item")
    sums = found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = peers.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"]).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    return ranked(pairs).unionByName(ranked(found.where("part = 'term'")).where(F.col("rank") <= top))
