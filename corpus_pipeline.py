"""Preparing a corpus for training, from raw documents to token ids.

Each stage takes the session, the documents that the stage before kept, and the
folder of input tables. All but the last return documents with the same columns,
whatever further columns there are and however they are named. Texts are read
whole, however long. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm import byte_bpe, jobs, mixing, quality, secret_scan, simhash, stored


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail the quality rules go.

    NULL, empty and very short texts fail. Repeated rows are judged alike.
    """
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays: the one with the smallest id.

    Of repeated rows one stays. Different texts that share an id are different
    documents. One without an id stays only if nothing in its group has one. All NULL
    and empty texts are one group.
    """
    return simhash.keep_first(docs, size=4, distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets give way to their kind in brackets.

    Where two overlap, the one that starts first is replaced. Every row stays, with its
    NULL or empty text if it has one.
    """
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document appears as often as the mix takes it, which may be never.

    A NULL source is a source of its own. Documents without an id take part. Rows that
    are equal in id, source and size tie, and the first by text are taken once more.
    """
    return mixing.mixed_documents(docs, jobs.draw_weights(spark, sf_dir))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document: doc_id, ids, and the text that the ids decode to.

    Every row is encoded, repeated ones too. A NULL text becomes an empty one, without ids.
    """
    return byte_bpe.encode(docs, byte_bpe.ranks_file(), decoded=True)


STAGES = [
    ("quality rules", drop_poor),
    ("near-duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored.written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
