"""Corpus jobs over an export folder's ``documents``, ``pages``, ``benchmark`` and ``labels`` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import (
    alignment, decontamination, language, licenses, mixing, page_text, quality_rules, repeats,
    resampling, shingle_join, simhash, token_files,
)
from stockroom.llm.storage import scratch_path

#: Labelled documents that a target model or classifier is learned from, at most about this many.
LABELLED_SAMPLE = 20_000

#: Shares of the tokens of a mixed corpus by domain; see ``labelled_domains``.
DOMAIN_WEIGHTS = {"clean": 0.97, "poor": 0.03, "toxic": 0.0}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from documents outside the held-out quarter."""
    docs = _table(spark, data_dir, "documents")
    profiles = language.learn_profiles(docs.where(~language.held_out()))
    found = language.identify_language(docs, profiles, keep=["doc_id"])
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document occur in ten-word passages of the benchmark, and in which items."""
    found = decontamination.find_contamination(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token file, and sum up each document as read back from it."""
    return write_token_file(spark, _table(spark, data_dir, "documents"))


def write_token_file(spark: SparkSession, docs: DataFrame, remember: bool = True) -> DataFrame:
    """Write ``docs`` to a new token file in the shared folder; a row for each document as read back.

    See ``token_files.write_tokens`` for ``remember``.
    """
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                             remember=remember)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices named or closely quoted in every document."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and failed quality rules of every document, with the verdict of the current policy."""
    ledger = quality_rules.record_failures(quality_rules.measure(_table(spark, data_dir, "documents")))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.rejected("2024-base").alias("base_failed"), (~quality_rules.rejected("2025-web")).alias("kept"),
        "failures")


def quality_rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many documents each quality rule fails, and how many only that rule rejects."""
    ledger = quality_rules.record_failures(quality_rules.measure(_table(spark, data_dir, "documents")))
    return quality_rules.ablation(ledger, "2025-web")


def _labelled(labels: DataFrame, size: int = LABELLED_SAMPLE) -> DataFrame:
    """About ``size`` rows of ``labels`` at most, chosen by a hash of the document id."""
    share = size / max(1, labels.count())
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the documents most like those labelled good, as many as the labels' share of good ones."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    target = docs.join(F.broadcast(_labelled(labels).where(good).select("doc_id").distinct()), "doc_id", "left_semi")
    share = labels.agg(F.avg(good.cast("double"))).first()[0]
    return resampling.resample(docs, target, share or 0.0)


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of a bounded sample of labelled documents, in the domains ``clean``, ``poor`` and ``toxic``."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean").when(F.col("quality") == 0, "poor")
    chosen = _labelled(labels).select("doc_id", domain.alias("domain"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("domain", "text")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rate of every document for a corpus of mostly clean and no toxic text."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return mixing.mix(docs, labelled_domains(docs, labels), DOMAIN_WEIGHTS)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and a digest of the rest."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    found = page_text.extract_text(_table(spark, data_dir, "pages"), page_text.learn_extractor(), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document, and how usual its pairs of tokens are.

    Alignments are written to the shared folder, to be counted and then judged by the counts.
    """
    folder, path = os.environ["TOKENIZER_DIR"], scratch_path(spark, "aligned")
    found = alignment.align_tokens(_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                   os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256").write.parquet(path)
    counted = alignment.count_links(spark.read.parquet(path), 32_000)
    return counted.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that have nine tenths of their three-word phrases in common."""
    return shingle_join.similar_groups(_table(spark, data_dir, "documents"), shingle=3, percent=90)
