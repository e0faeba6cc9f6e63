"""Prepare a raw document corpus for training a language model.

The stages, in order: keep documents written in a language, cut line passages
that earlier documents hold, keep one of each group of near duplicates, drop
documents with benchmark items, and mix the sources. Each stage reads what the
one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.llm import decontamination, language, lines, mixing, near_duplicates
from trendlab.storage import new_run_dir, write_parquet


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a language (null, empty or without a letter), and fill in missing labels.

    A given label always wins over the predicted language, even where they differ.
    """
    model = language.fit(docs.where(~language.held_out()))
    found = docs.withColumn("_predicted", language.language_of("text", model)["lang"])
    found = found.where(F.col("_predicted") != language.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "_predicted")).select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut multi-line passages that an earlier document holds; a document made of nothing else goes."""
    cut = lines.remove_repeated_lines(docs, removed="removed_chunks")
    left = F.col("removed_chunks") == 0
    return (
        cut.where(left | (F.trim("text") != ""))
        .withColumn("n_chars", F.when(left, F.col("n_chars")).otherwise(F.length("text")))
        .select(docs.columns)
    )


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group that shares four fifths of its five-word shingles."""
    groups = near_duplicates.near_duplicate_groups(docs)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which a benchmark item stands, unchanged or nearly so."""
    return decontamination.drop_benchmark_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat small sources and thin out large ones, then shuffle; ``copy`` numbers the repetitions."""
    return mixing.mix_sources(docs, mixing.source_rates(docs))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", cut_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark items", drop_benchmark_documents),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored in the shared folder."""
    folder, docs = new_run_dir(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_parquet(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
