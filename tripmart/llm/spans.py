"""Where a pattern matches in a text, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,match:string>"


def _blocks(items: Column) -> Column:
    """An array cut into as many blocks as each has items, about.

    Adding to an array copies it. Where blocks are filled one by one and then joined,
    no item is copied more often than the square root of their number.
    """

    def cut(items: Column) -> Column:
        n = F.greatest(F.lit(16), F.ceil(F.sqrt(F.size(items))).cast("int"))
        starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), n)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda start: F.slice(items, start, n))

    # as the item of an array, the items are computed once and not for each block
    return F.transform(F.array(items), cut)[0]


def matches(text: Column, pattern: Column | str, kind: str) -> Column:
    """All matches from left to right as an array of kind, start, end (code points, end exclusive) and match.

    Texts between the matches and the matches themselves alternate, so adding up
    their lengths gives every position. A NULL text has no matches.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    none = F.array().cast(f"array<{SPAN}>")
    pairs = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"), F.split(text, pattern, -1).alias("before"))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["before"])
        end = start + F.length(pair["match"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def block(done: Column, pairs: Column) -> Column:
        more = lambda inner: F.struct(inner["at"].alias("at"), F.concat(done["spans"], inner["spans"]).alias("spans"))
        return F.aggregate(pairs, F.struct(done["at"].alias("at"), none.alias("spans")), step, more)

    # the text after the last match has none beside it
    blocks = _blocks(F.filter(pairs, lambda p: p["match"].isNotNull()))
    found = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), none.alias("spans")), block, lambda done: done["spans"])
    return F.when(text.rlike(pattern) if isinstance(pattern, str) else F.regexp_like(text, pattern), found).otherwise(none)


def joined(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def ordered(spans: Column, kinds: list[str], by_start: bool) -> Column:
    """Sorted by start and then kind as listed, or by kind first."""
    place = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"])

    def compare(a: Column, b: Column) -> Column:
        keys = [(a["start"], b["start"]), (place(a), place(b))]
        first, second = keys if by_start else keys[::-1]
        sign = lambda x, y: F.when(x < y, -1).when(x > y, 1)
        return F.coalesce(sign(*first), sign(*second), sign(a["end"], b["end"]), F.lit(0))

    return F.array_sort(spans, compare)


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span, in order of start, replaced by its kind in brackets; where spans overlap, the first stays.

    Finding a place in a text means reading up to it. So each block of spans takes its
    piece of the text first and looks for its places there.
    """
    empty = F.array().cast("array<string>")

    def block(done: Column, spans: Column) -> Column:
        begin = done["at"]
        piece = F.substring(text, begin + 1, F.array_max(F.transform(spans, lambda s: s["end"])) - begin)

        def step(inner: Column, span: Column) -> Column:
            kept = F.substring(inner["piece"], inner["at"] - begin + 1, span["start"] - inner["at"])
            more = F.array(kept, F.concat(F.lit("["), span["kind"], F.lit("]")))
            redacted = F.struct(span["end"].alias("at"), F.concat(inner["parts"], more).alias("parts"), inner["piece"].alias("piece"))
            return F.when(span["start"] >= inner["at"], redacted).otherwise(inner)

        start = F.struct(begin.alias("at"), empty.alias("parts"), piece.alias("piece"))
        return F.aggregate(spans, start, step, lambda inner: F.struct(inner["at"].alias("at"), F.concat(done["parts"], inner["parts"]).alias("parts")))

    start = F.struct(F.lit(0).alias("at"), empty.alias("parts"))
    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(_blocks(spans), start, block, rest)).otherwise(text)
