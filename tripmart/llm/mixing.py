"""Mixing sources to target weights.

Every source gets a word budget from its weight. What a source takes beyond
whole passes over its documents is a weighted random selection without
replacement (Efraimidis and Spirakis): each document draws an exponential key
scaled by its quality weight, and the smallest keys are taken until their sizes
fill the budget. Keys are cut into ranges whose sizes are summed first, so a
source of any size is sorted in many small parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.stored import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
#: Times that a document may be taken at most.
MOST_PASSES = 3
#: Documents in one key range, about.
RANGE_ROWS = 2_000


def n_words(text: str) -> Column:
    """Words between ASCII white space; a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame) -> DataFrame:
    """Adds ``target`` to a table of source, size and weight, one row for each source.

    Targets share the total size by weight. None exceeds MOST_PASSES times its
    source's size; what is cut off there is shared among the others by weight
    again, until none is above. That ends where the capped sources are those with
    the smallest cap for their weight, so one sorted pass finds them.
    """
    cap = F.col("size") * MOST_PASSES
    order = Window.orderBy(cap / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    share = (F.sum("size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0))) / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    capped = sources.withColumn("share", share).withColumn("capped", F.col("share") * F.col("weight") >= cap)
    rate = F.min(F.when(~F.col("capped"), F.struct(F.col("size") * MOST_PASSES / F.col("weight"), "share"))).over(every)["share"]
    return capped.withColumn("target", F.when(F.col("capped"), cap.cast("double")).otherwise(rate * F.col("weight"))).select("source", "size", "weight", "target")


def cycled_weights(sizes: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Gives sources, ordered by code point with NULL last, the weights in turn. One row for each source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def mix(docs: DataFrame, quality: DataFrame | None = None, weights: tuple[int, ...] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """Decides how often each document is taken.

    ``docs`` has doc_id, text and source. ``quality`` may give documents, by
    doc_id, a positive weight of the draw; others have weight 1. Returns doc_id, size (words), source_size, target
    (its source's), passes (times the document is taken) and taken (words). Empty
    documents have size zero and are taken with the passes over their source. The
    draw is a hash of doc_id, text size and ``seed``, so reruns agree; repeated rows
    have equal keys, so at the edge of a budget some of them may be taken once more than
    the others. A NULL source is a source of its own.
    """
    sized = docs.select("doc_id", "source", n_words("text").alias("size"))
    if quality is None:
        sized = sized.withColumn("quality", F.lit(1.0))
    else:
        weighed = quality.groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
        sized = sized.join(weighed, "doc_id", "left").fillna(1.0, "quality")
    sized = checkpointed(sized)
    draw = ((F.xxhash64("doc_id", "size", F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))) + 0.5) / float(1 << 53)
    keyed = sized.withColumn("key", -F.log(draw) / F.col("quality"))
    ranges = max(1, sized.count() // RANGE_ROWS)
    keyed = keyed.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * ranges))

    sums = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    budget = targets(cycled_weights(sums.groupBy("source").agg(F.sum("range_size").alias("size")), weights))
    budget = budget.select(F.col("source").alias("of"), F.col("size").alias("source_size"), "target")
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0))).join(budget, F.expr("source <=> of")).drop("of", "range_size")
    sums = sums.withColumnsRenamed({"source": "of", "range": "part"})

    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.col("target") - F.col("whole") * F.col("source_size")
    in_range = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = keyed.join(sums, F.expr("source <=> of and range = part")).withColumn("whole", whole)
    filled = F.col("before") + F.sum("size").over(in_range)  # with this document
    # the document at the edge is taken if that ends nearer to the budget
    more = (filled - F.col("size") / 2 <= left).cast("long")
    passes = placed.withColumn("passes", F.col("whole") + F.when(F.col("whole") < MOST_PASSES, more).otherwise(0))
    return passes.select("doc_id", "size", "source_size", "target", "passes", (F.col("size") * F.col("passes")).alias("taken"), "source")


def mixed_documents(docs: DataFrame, quality: DataFrame | None = None, weights: tuple[int, ...] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """The mix itself: every document with all its columns, as often as :func:`mix` takes it.

    Rows of equal id, source and size, those without an id included, can't be told apart
    by the draw; as many of them as the mix takes once more are the first by text.
    """
    spot = F.xxhash64("doc_id", F.coalesce("source", F.lit("\0")), "size")
    passes = mix(docs, quality, weights, seed).select(spot.alias("spot"), "passes")
    # equal rows differ by one pass at most
    passes = passes.groupBy("spot").agg(F.min("passes").alias("least"), F.sum("passes").alias("total"), F.count("*").alias("rows"))
    passes = passes.where("total > 0").select("spot", "least", (F.col("total") - F.col("least") * F.col("rows")).alias("more"))
    rows = docs.select("doc_id", "source", n_words("text").alias("size"), F.xxhash64("text").alias("digest"), F.struct("*").alias("row"))
    rows = rows.select(spot.alias("spot"), "digest", "row").withColumn("place", F.row_number().over(Window.partitionBy("spot").orderBy("digest")))
    times = F.col("least") + (F.col("place") <= F.col("more")).cast("int")
    taken = rows.join(passes, "spot").withColumn("times", times.cast("int")).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
