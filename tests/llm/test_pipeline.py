"""The stages on a small corpus with cases planted for each of them. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def corpus(spark, scratch):
    rng = random.Random(11)
    good = [prose(rng, 150) for _ in range(40)]
    test_item = prose(rng, 30)
    poor = [" ".join(f"{w}***" for w in prose(rng, 100).split()) for _ in range(20)]
    toxic = [prose(rng, 60) + " idiot scum moron " * 5 + prose(rng, 60) for _ in range(20)]
    texts = [*good, *poor, *toxic, good[0], good[0], f"{prose(rng, 50)} {test_item} {prose(rng, 50)}", "12345 ???", "", None]
    docs = [(i, t, "en", i * 0.5) for i, t in enumerate(texts)]
    docs.append(docs[5])
    labels = [(i, int(not 40 <= i < 60), int(60 <= i < 80)) for i in range(80)]
    folder = f"{scratch}/corpus"
    spark.createDataFrame(docs, "doc_id long, text string, lang string, n_words double").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, test_item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, expected = docs.columns, [set(range(83)), set(range(80)) | {82}, set(range(80))]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, expected):
        docs = stage(spark, docs, corpus).cache()
        assert docs.columns == columns
        assert {r.doc_id for r in docs.collect()} == ids
    assert docs.count() == 80
    mixed = {r.doc_id for r in corpus_pipeline.mix_to_weights(spark, docs, corpus).collect()}
    assert set(range(40)) <= mixed and len(mixed) < 50 and not mixed & set(range(60, 80))


def test_run_writes_kept_documents(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).orderBy("doc_id").collect()
    assert {r.doc_id for r in rows} >= set(range(40))
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]


def test_documents_without_an_id_stay(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    expected = {r.text for r in docs.where("doc_id between 30 and 39").collect()}
    docs = docs.withColumn("doc_id", F.expr("if(doc_id between 30 and 39, null, doc_id)"))
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_to_weights):
        docs = stage(spark, docs, corpus).cache()
        found = docs.where("doc_id is null and text is not null").collect()
        assert len(found) == 10 and {r.text for r in found} == expected


def test_empty_documents(spark, scratch, corpus, no_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, corpus).count() == 0
