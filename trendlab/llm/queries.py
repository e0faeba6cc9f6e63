"""Corpus jobs over a folder of tables: each applies one operator of this package to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.llm import decontamination, language, lines, mixing, near_duplicates, neighbours, passages, personal_data, ranked_search, suffixes, toxicity, warc
from trendlab.storage import new_run_dir


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Language of every document, learnt from the labelled three quarters; a quarter is held out to measure accuracy."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    model = language.fit(docs.where(~language.held_out()))
    return docs.select(
        "doc_id", language.held_out().alias("held_out"), language.language_of("text", model).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def documents_without_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Every document without the multi-line passages that an earlier document already holds."""
    return lines.remove_repeated_lines(spark.read.parquet(f"{source}/documents.parquet"))


def documents_mixed_by_source(spark: SparkSession, source: str) -> DataFrame:
    """The corpus with small sources repeated and large ones thinned: shares follow the square root of the sizes."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return mixing.mix_sources(docs, mixing.source_rates(docs))


def page_archive_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages as web archives, read the archives back, and return what each record says of its page."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{source}/pages.parquet"), path)
    page = lambda uri: F.regexp_extract(uri, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return warc.read_archives(spark, path).where("problem is null").select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest",
        "record_type", page("refers_to").alias("refers_to"), "target_uri",
    )


def documents_without_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """How many words of each document repeat an earlier passage of 20 words, and a digest of what remains."""
    kept = passages.remove_repeated_passages(spark.read.parquet(f"{source}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the fixed-pattern spans, and all spans."""
    found = personal_data.find_personal_data(spark.read.parquet(f"{source}/documents.parquet"))
    fixed = F.filter("spans", lambda s: s["fixed"])
    count = lambda kind: F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("email"), count("ip"), count("card"), count("phone"),
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return neighbours.nearest_neighbours(spark.read.parquet(f"{source}/embeddings.parquet"))


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return near_duplicates.near_duplicate_groups(docs, words=3, similarity=(90, 100))


def documents_with_benchmark_items(spark: SparkSession, source: str) -> DataFrame:
    """Every benchmark item that stands in a document, word for word or slightly changed."""
    docs, items = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("documents", "benchmark"))
    return decontamination.find_benchmark_items(docs, items)


def documents_without_repeated_strings(spark: SparkSession, source: str) -> DataFrame:
    """How many bytes of each document lie in strings of 400 bytes that occur elsewhere, and a digest of the rest."""
    kept = suffixes.remove_repeated_strings(spark.read.parquet(f"{source}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """How toxic every document is, learnt from four fifths of the labelled ones; a fifth is held out to measure accuracy."""
    docs, labels = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_of("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_for_benchmark_items(spark: SparkSession, source: str) -> DataFrame:
    """The fifty documents that match each benchmark item best by their common terms."""
    docs, items = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("documents", "benchmark"))
    return ranked_search.best_documents(docs, items)
