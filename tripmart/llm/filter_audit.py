"""How text filters overlap: what each removes in every order, and its fair share.

Five filters leave 32 possible coalitions. Documents are first reduced to counts by
the set of filters that they fail, and these to what each coalition removes. Every
figure of every order is then a difference of two coalitions. A filter's Shapley
value is its coefficient in a least-squares fit of additive shares to these removals,
weighted by the Shapley kernel and bound to share out all that is removed. The fit is
solved once, in exact fractions.
"""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
EVERY = (1 << len(FILTERS)) - 1
_WORD = r"[^\x20\x09-\x0D]+"


def failures(docs: DataFrame) -> DataFrame:
    """Returns doc_id, source and ``failed`` for every document, one bit for each filter that it fails.

    A: under 50 words. B: distinct words are under 65 % of all. C: capitals A to Z
    exceed 5 % of the characters. D: holds one of ``#$%&*|``. E: a document with a
    smaller id has the same text. A NULL text counts as empty and a NULL source as
    ''. Rows that share an id aren't each other's copies, and a row without an id
    neither is a copy nor has any. Other columns are left out.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all("text", F.lit(_WORD), F.lit(0))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), text.alias("text"))
    rows = rows.select("doc_id", "source", "text", F.sha2("text", 256).alias("digest"), F.size(words).alias("n_words"), F.size(F.array_distinct(words)).alias("n_distinct"))
    conditions = [
        F.col("n_words") < 50,
        100 * F.col("n_distinct").cast("long") < 65 * F.col("n_words").cast("long"),
        100 * F.regexp_count("text", F.lit("[A-Z]")).cast("long") > 5 * F.length("text").cast("long"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    own = sum((c.cast("int") * (1 << i) for i, c in enumerate(conditions)), F.lit(0))
    rows = rows.select("doc_id", "source", "digest", own.alias("own"))
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copy = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)).cast("int") * (1 << 4)
    return rows.join(first, "digest").select("doc_id", "source", (F.col("own") + copy).alias("failed"))


def shapley_weights(players: int) -> list[list[Fraction]]:
    """For each player, the factor of every coalition's value (by bit mask) in the player's Shapley value.

    Solves the normal equations of the kernel-weighted fit together with the
    condition that the shares add up to the value of all players.
    """
    every = (1 << players) - 1
    inner = range(1, every)
    kernel = {s: Fraction(players - 1, math.comb(players, s.bit_count()) * s.bit_count() * (players - s.bit_count())) for s in inner}
    has = lambda s, i: s >> i & 1
    rows = []
    for i in range(players):
        left = [sum(kernel[s] for s in inner if has(s, i) and has(s, j)) for j in range(players)]
        rows.append([*left, Fraction(1), *(kernel[s] * has(s, i) if s in kernel else Fraction(0) for s in range(every + 1))])
    rows.append([*[Fraction(1)] * players, Fraction(0), *(Fraction((s == every) - (s == 0)) for s in range(every + 1))])
    for at in range(players + 1):
        pivot = next(r for r in range(at, players + 1) if rows[r][at])
        rows[at], rows[pivot] = rows[pivot], rows[at]
        rows[at] = [x / rows[at][at] for x in rows[at]]
        for r in range(players + 1):
            if r != at and rows[r][at]:
                rows[r] = [x - rows[r][at] * y for x, y in zip(rows[r], rows[at])]
    return [row[players + 1 :] for row in rows[:players]]


def _coalitions(measure: str) -> Column:
    """What each coalition of filters removes, by its bit mask."""
    return F.array(*(F.sum(F.when(F.col("failed").bitwiseAND(s) != 0, F.col(measure)).otherwise(0)) for s in range(EVERY + 1)))


def _steps() -> Column:
    """Every step of every order: filter_order, step, the step's filter, its bit, and the bits of the filters before it."""
    steps = []
    for order in itertools.permutations(range(len(FILTERS))):
        name, before = "".join(FILTERS[i] for i in order), 0
        for step, i in enumerate(order, 1):
            steps.append(F.struct(F.lit(name).alias("filter_order"), F.lit(step).alias("step"), F.lit(i).alias("filter"), F.lit(1 << i).alias("own"), F.lit(before).alias("before")))
            before |= 1 << i
    return F.array(*steps)


def interactions(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What every step of every filter order does, for each source.

    ``failed`` comes from :func:`failures`; ``labels`` has doc_id, quality and toxic,
    and an id that repeats there counts as 1 if any of its rows does. Returns part
    (the source), filter_order, step, kept (documents left after the step), removed
    (here), redundant (failing the step's filter but removed before), unique_fails
    (failing that filter only), good_lost and toxic_lost (removed here and labelled so)
    and shapley (what the filter removes, summed over all orders). An empty table gives
    no rows.
    """
    marks = labels.groupBy("doc_id").agg(*(F.coalesce(F.max(F.col(c) == 1), F.lit(False)).cast("long").alias(c) for c in ("quality", "toxic")))
    marked = failed.select("doc_id", "source", "failed").join(marks, "doc_id", "left").fillna(0, ["quality", "toxic"])
    counts = marked.groupBy("source", "failed").agg(F.count("*").alias("n"), F.sum("quality").alias("good"), F.sum("toxic").alias("toxic"))
    tables = counts.groupBy(F.col("source").alias("part")).agg(F.sum("n").alias("total"), *(_coalitions(m).alias(m) for m in ("n", "good", "toxic")))

    orders = math.factorial(len(FILTERS))
    shares = []
    for weights in shapley_weights(len(FILTERS)):
        shares.append(sum((F.col("n")[s] * int(w * orders) for s, w in enumerate(weights) if w), F.lit(0)))
    steps = tables.withColumn("shapley", F.array(*shares)).withColumn("at", F.explode(_steps()))
    steps = steps.select("*", "at.own", "at.before", (F.col("at.before") + F.col("at.own")).alias("after"))
    gained = lambda m: F.col(m)[F.col("after")] - F.col(m)[F.col("before")]
    return steps.select(
        "part", "at.filter_order", "at.step",
        (F.col("total") - F.col("n")[F.col("after")]).alias("kept"),
        gained("n").alias("removed"),
        (F.col("n")[F.col("own")] - gained("n")).alias("redundant"),
        (F.col("n")[EVERY] - F.col("n")[F.lit(EVERY) - F.col("own")]).alias("unique_fails"),
        gained("good").alias("good_lost"),
        gained("toxic").alias("toxic_lost"),
        F.col("shapley")[F.col("at.filter")].alias("shapley"),
    )
