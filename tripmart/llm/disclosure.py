"""Finding personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Removing these is not enough where a word stands beside one person's data again
and again and hardly anywhere else: it still tells who is meant. So co-occurrence
over the whole corpus estimates, for each word near an entity, how strongly it
reveals the entity. Words above the threshold are removed as well.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm import spans
from tripmart.llm.stored import checkpointed

KINDS = ["email", "ip", "card", "phone", "term"]
_LOCAL = "[A-Za-z0-9._%+-]"
# A match can only start where a run of its characters starts or where the last match ended, and
# no part ever gives characters back, so long runs are read once.
_EMAIL = rf"{_LOCAL}(?:(?<!{_LOCAL}{{2}})|(?<=\G{_LOCAL})){_LOCAL}*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?<![0-9]{2})(?:[\x20-]?[0-9]){15,}+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_WORD = r"\p{L}{4,}"


@dataclass(frozen=True)
class Limits:
    """When a word gives an entity away.

    The word stands within ``reach`` characters of the entity in at least ``documents``
    documents whose wording differs, these are at least ``share`` of all documents that
    hold the word, and seeing it adds at least ``bits`` of information.
    """

    reach: int = 60
    documents: int = 3
    share: float = 0.5
    bits: float = 4.0


#: Revealing words up to this number are broadcast; more are joined by a shuffle.
BROADCAST_TERMS = 20_000


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether a card number's check digit is right."""
    digits = F.reverse(_digits(match))
    value = lambda i: F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    each = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: value(i) - F.when(value(i) > 9, 9).otherwise(0))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10 == 0


def _small_parts(match: Column) -> Column:
    """Whether all parts of an IP address are at most 255."""
    bare = lambda part: F.regexp_replace(part, "^0+", "")
    return F.forall(F.split(match, r"\."), lambda p: (F.length(bare(p)) <= 3) & (F.lpad(bare(p), 3, "0") <= "255"))


def entities(text: Column) -> Column:
    """Personal data in a text by kind and then start; matches that fail a kind's check are dropped."""
    none = F.array().cast(f"array<{spans.SPAN}>")
    email = F.when(F.contains(text, F.lit("@")), spans.matches(text, _EMAIL, "email")).otherwise(none)
    ip = F.filter(spans.matches(text, _IP, "ip"), lambda s: _small_parts(s["match"]))
    card = F.filter(spans.matches(text, _CARD, "card"), lambda s: (F.length(_digits(s["match"])) <= 19) & _luhn(s["match"]))
    phone = F.when(F.contains(text, F.lit("+")), spans.matches(text, _PHONE, "phone")).otherwise(none)
    return F.concat(email, ip, card, F.filter(phone, lambda s: F.length(_digits(s["match"])).between(8, 15)))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)))


def _small(terms: DataFrame) -> DataFrame:
    """Terms to join with, broadcast if they are few."""
    return F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms


def revealing_terms(found: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Words that give an entity away: term, entity, share and bits.

    ``found`` has doc_id, text and spans. Copies of a text count as one document
    everywhere, and copies of a passage as one piece of evidence.
    """
    digest = F.xxhash64("text").alias("digest")
    mention = found.where(F.size("spans") > 0).select(digest, "text", F.explode("spans").alias("span"))
    start, end = F.col("span.start"), F.col("span.end")
    # one letter more on each side tells whether a word is cut there; such pieces are dropped
    before, after = F.substring("text", F.greatest(start - limits.reach, F.lit(1)), F.least(start, F.lit(limits.reach + 1))), F.substring("text", end + 1, F.lit(limits.reach + 1))
    before = F.when(start > limits.reach, F.regexp_replace(before, r"^\p{L}+", "")).otherwise(before)
    after = F.when(F.length(after) > limits.reach, F.regexp_replace(after, r"\p{L}+\z", "")).otherwise(after)
    around = F.concat_ws(" ", before, after)
    near = checkpointed(mention.select("digest", F.lower("span.match").alias("entity"), around.alias("around")).distinct())
    once = near.groupBy("entity", F.xxhash64("around").alias("wording")).agg(F.min("digest").alias("digest"), F.first("around").alias("around"))
    known = near.groupBy("entity").agg(F.count_distinct("digest").alias("entity_docs")).where(F.col("entity_docs") >= limits.documents)
    pairs = once.join(known, "entity").select("entity", "entity_docs", "digest", F.explode(_words(F.col("around"))).alias("term")).distinct()
    pairs = checkpointed(pairs.groupBy("entity", "entity_docs", "term").agg(F.count("*").alias("wordings")).where(F.col("wordings") >= limits.documents))
    if pairs.isEmpty():
        return pairs.select("term", "entity", F.lit(0.0).alias("share"), F.lit(0.0).alias("bits"))
    beside = near.select("entity", "digest", F.explode(_words(F.col("around"))).alias("term")).distinct()
    both = beside.groupBy("entity", "term").agg(F.count("*").alias("both"))
    # a word beside many entities is held by at least as many documents, so its share is too low without counting the others
    least = beside.select("digest", "term").distinct().groupBy("term").agg(F.count("*").alias("least_docs"))
    pairs = checkpointed(pairs.join(both, ["entity", "term"]).join(least, "term").where(F.col("both") >= limits.share * F.col("least_docs")))
    terms = checkpointed(pairs.select("term").distinct())
    held = found.select(digest, F.explode(_words(F.col("text"))).alias("term")).join(_small(terms), "term")
    held = held.distinct().groupBy("term").agg(F.count("*").alias("term_docs"))
    share = F.least(F.col("both") / F.col("term_docs"), F.lit(1.0))
    scored = pairs.join(held, "term").withColumn("share", share)
    bits = F.log2(F.col("share") * found.select(digest).distinct().count() / F.col("entity_docs"))
    return scored.withColumn("bits", bits).where((F.col("share") >= limits.share) & (F.col("bits") >= limits.bits)).select("term", "entity", "share", "bits")


def find(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Returns doc_id, text and ``spans`` for every document.

    Spans hold kind (email, ip, card, phone or term), start, end (code points, end
    exclusive) and match, by kind and then start. A NULL or empty text has none.
    Repeated rows are each returned; other columns are left out.
    """
    found = docs.select("doc_id", "text", entities(F.col("text")).alias("spans"))
    terms = checkpointed(revealing_terms(found, limits).select("term").distinct())
    if terms.isEmpty():
        return found
    each = found.select("doc_id", F.xxhash64("text").alias("digest"), F.explode(_words(F.col("text"))).alias("term"))
    held = each.join(_small(terms), "term")
    held = held.groupBy("doc_id", "digest").agg(F.array_join(F.collect_set("term"), "|").alias("terms"))
    held = held.select(F.col("doc_id").alias("held_id"), F.col("digest").alias("held_digest"), "terms")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), "terms", F.lit(r")(?!\p{L})"))
    more = F.when(F.col("terms").isNotNull(), spans.matches(F.col("text"), pattern, "term"))
    joined = found.join(held, F.expr("doc_id <=> held_id and xxhash64(text) = held_digest"), "left")
    return joined.select("doc_id", "text", F.concat("spans", F.coalesce(more, F.array().cast(f"array<{spans.SPAN}>"))).alias("spans"))


def sanitized(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """doc_id and text, with personal data generalised to its kind in brackets, and revealing words to [term]."""
    by_start = spans.ordered(F.col("spans"), KINDS, by_start=True)
    return find(docs, limits).select("doc_id", spans.redact(F.col("text"), by_start).alias("text"))
