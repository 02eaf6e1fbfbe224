"""Every corpus job and the pipeline over the small and the odd input tables."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripmart.llm import jobs, stored

BY_DOCUMENT = [
    jobs.remove_repeated_passages, jobs.count_tokens, jobs.mix_sources, jobs.judge_quality, jobs.encode_documents,
    jobs.group_near_duplicates, jobs.score_toxicity, jobs.find_personal_data, jobs.find_secrets, jobs.join_similar_documents,
]


@pytest.mark.parametrize("job", BY_DOCUMENT, ids=lambda j: j.__name__)
def test_one_row_for_each_document(spark, small_dir, odd_dir, job):
    for folder in (small_dir, odd_dir):
        ids = sorted((r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()), key=repr)
        assert sorted((r.doc_id for r in job(spark, folder).collect()), key=repr) == ids


def test_nearest_vectors(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        found = jobs.nearest_vectors(spark, folder).collect()
        assert found and all(r.query_id % 50 == 0 and 1 <= r["rank"] <= 5 for r in found)


def test_audits(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet").fillna("", ["lang", "source"])
        groups = docs.select("lang", "source").distinct()
        pairs = jobs.compare_sources(spark, folder).where("part = 'pair'")
        assert pairs.count() == groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source <> item").count()
        assert jobs.audit_filters(spark, folder).count() == 600 * docs.select("source").distinct().count()


def test_decoded_texts_are_the_texts(spark, small_dir):
    texts = {r.doc_id: hashlib.sha256(r.text.encode()).hexdigest() for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert {r.doc_id: r.decoded_sha256 for r in jobs.encode_documents(spark, small_dir).collect()} == texts


def test_pipeline(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, folder)
            assert kept.columns == docs.columns
        result = corpus_pipeline.run(spark, folder)
        assert 0 < result.count() and result.where("size(ids) = 0").count() == 0


def test_pipeline_keeps_texts_with_shared_or_missing_ids(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    good = corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.drop_poor(spark, docs, small_dir), small_dir)
    ids = F.when(F.col("doc_id") % 3 == 0, F.lit(None)).when(F.col("doc_id") % 3 == 1, F.lit(7)).otherwise(F.col("doc_id"))
    good = stored.written(good.withColumn("doc_id", ids.cast("long")), "test-shared-ids")
    kept = good
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, kept, small_dir)
    assert sorted(r.text for r in kept.collect()) == sorted(r.text for r in good.collect())
    empty = str(tmp_path)
    good.limit(0).write.parquet(f"{empty}/documents.parquet")
    spark.read.parquet(f"{small_dir}/labels.parquet").write.parquet(f"{empty}/labels.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
