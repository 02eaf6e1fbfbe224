"""Ready-to-run corpus jobs over a folder of input tables.

Each job takes the session and the folder, applies one operator to its whole
table, and returns digests and counts instead of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import byte_bpe, disclosure, filter_audit, jaccard_join, mixing, quality, secret_scan, simhash, source_divergence, spans, substring_dedup, token_counts, topk, toxicity


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document keeps once passages of 50 words that earlier documents have are removed."""
    return substring_dedup.digest_kept(substring_dedup.remove_repeats(_read(spark, data_dir, "documents"), size=50))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products for every fiftieth vector."""
    vectors = topk.quantized(_read(spark, data_dir, "embeddings"))
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    return token_counts.count_tokens(_read(spark, data_dir, "documents"), token_counts.tokenizer_file(), limit=2048)


def draw_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents labelled as good are drawn earlier than others, and those labelled as poor later."""
    good = F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5)
    return _read(spark, data_dir, "labels").select("doc_id", good.alias("quality"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    mixed = mixing.mix(_read(spark, data_dir, "documents"), draw_weights(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return quality.score(_read(spark, data_dir, "documents"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return byte_bpe.round_trip(_read(spark, data_dir, "documents"), byte_bpe.ranks_file())


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and its group of near-duplicates."""
    return simhash.near_duplicates(_read(spark, data_dir, "documents"), size=4, distance=4)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids, by checksum, never lends its labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels").where(~held_out))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted", "examples")


def _digest(found: Column, kinds: list[str]) -> Column:
    """Digest of the spans of some kinds."""
    return F.sha2(spans.joined(F.filter(found, lambda s: s["kind"].isin(kinds))), 256)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data or words that give it away."""
    found, kinds = disclosure.find(_read(spark, data_dir, "documents")), ["email", "ip", "card", "phone"]
    counts = [spans.count(F.col("spans"), k).alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, _digest(F.col("spans"), kinds).alias("base_sha256"), spans.joined(F.col("spans")).alias("spans"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords, keys or tokens."""
    found, kinds = secret_scan.scan(_read(spark, data_dir, "documents")), ["assign", "access", "hex"]
    counts = [spans.count(F.col("spans"), k).alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, _digest(F.col("spans"), kinds).alias("base_sha256"), spans.joined(F.col("spans")).alias("spans"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of shingles of three words, and its component under a Jaccard similarity of 0.9."""
    return jaccard_join.join_similar(_read(spark, data_dir, "documents"), size=3, percent=90)


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the word use of each language's sources differs, with the terms that each source overuses most."""
    return source_divergence.divergence(_read(spark, data_dir, "documents"), least=3, top=200)


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in each source, step by step in every order."""
    return filter_audit.interactions(filter_audit.failures(_read(spark, data_dir, "documents")), _read(spark, data_dir, "labels"))
