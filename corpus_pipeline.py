"""From raw documents to the token file of a training corpus, in five stages.

Each stage takes all documents that the stage before it kept, as written to Parquet, and returns those
it keeps with their columns unchanged. The last one writes the token file and describes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import decontamination, jobs, language, mixing, simhash
from stockroom.llm.words import free_name

#: Part of a language profile's order that a text must share at least to count as that language.
LEAST_LANGUAGE_SCORE = 0.1


def _key() -> Column:
    """What tells documents apart: the id, or for those without one a hash of the text, which sorts after usual ids."""
    return F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62)))


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language.

    Profiles are learned from the documents that have a ``lang``; without any, all documents stay.
    """
    profiles = language.learn_profiles(docs)
    if not profiles.languages:
        return docs
    name, score = free_name(docs.columns, "language"), free_name(docs.columns, "language_score")
    found = language.identify_language(docs, profiles, into=(name, score))
    return found.where((F.col(name) != language.UNDETERMINED) & (F.col(score) >= LEAST_LANGUAGE_SCORE)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group, and one row of each id.

    Documents without an id are told apart by their text, and give way to a near duplicate that has one.
    """
    key = free_name(docs.columns, "key")
    keyed = docs.withColumn(key, _key())
    firsts = simhash.near_duplicates(keyed, key).where("doc_id = component_id").select(F.col("doc_id").alias(key))
    return keyed.join(firsts, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.

    They go whole: what surrounds a test passage often gives it away.
    """
    names = tuple(free_name(docs.columns, n) for n in ("shared_words", "shared_spans", "shared_items"))
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_contamination(docs, benchmark, into=names)
    return found.where(F.size(names[1]) == 0).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each document with its fitted rate as the chance, decided by its id, or by its text if it has none."""
    key = free_name(docs.columns, "key")
    keyed = docs.withColumn(key, _key())
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rates = mixing.mix(keyed, jobs.labelled_domains(docs, labels), jobs.DOMAIN_WEIGHTS, key)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1_000_003)) / 1_000_003
    chosen = rates.where(draw < F.col("rate")).select(F.col("doc_id").alias(key))
    return keyed.join(chosen, key, "left_semi").select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token file; returns each document's place, length and checksum in it.

    Workers keep nothing they learned, as they share their memory with the other stages.
    """
    return jobs.write_token_file(spark, docs, remember=False)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing to target weights", mix_to_weights),
    ("token file", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``. Results in between go to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = jobs.scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
