"""Corpus jobs over whole tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, exact_duplicates, mixing, near_duplicates
from tessera.llm import (
    language_id, language_model, page_text, quality_rules, repeated_passages, secret_scan, toxicity,
)
from tessera.session import load_table


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and the places of all findings."""
    versions = load_table(spark, tables_dir, "documents").select(
        F.col("doc_id").alias("path"), "text"
    )
    found = secret_scan.findings_by_path(versions, secret_scan.scan_unseen(versions))
    base = [rule.kind for rule in secret_scan.BASE_RULES]

    def count(kind: str):
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")

    def listed(findings):
        return F.array_join(
            F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ","
        )

    return found.select(
        F.col("path").alias("doc_id"),
        *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(listed(F.filter("findings", lambda f: f["kind"].isin(base))), 256).alias(
            "base_sha256"
        ),
        listed(F.col("findings")).alias("spans"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(load_table(spark, tables_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates.near_duplicate_groups(load_table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix with weighted sources takes each document."""
    return mixing.mix_sources(load_table(spark, tables_dir, "documents")).drop("row_key")


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the long passages that earlier documents hold."""
    cleaned = repeated_passages.remove_repeats(load_table(spark, tables_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed"
    )


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row for each document and item."""
    return decontamination.benchmark_leaks(
        load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark")
    )


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of exact duplicates."""
    return exact_duplicates.exact_duplicates(load_table(spark, tables_dir, "documents"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup, address and host."""
    pages = load_table(spark, tables_dir, "pages")
    model = language_id.train_languages(load_table(spark, tables_dir, "documents"))
    evidence = pages.select(
        F.col("page_id").alias("id"), F.col("html"),
        language_id.markup_language(F.col("html")).alias("declared"),
        language_id.address_suffix(F.col("url")).alias("suffix"),
        F.nullif(page_text.host_of("url"), F.lit("")).alias("host"),
    )
    return language_id.identify_languages(page_text.with_text(evidence), model).withColumnRenamed(
        "id", "page_id"
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learnt from labels outside the held-out fifth."""
    docs = load_table(spark, tables_dir, "documents")
    labels = load_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    known = docs.select("doc_id", "text").join(labels, "doc_id").where(~held_out)
    return toxicity.score_toxicity(docs, known).select(
        "doc_id", held_out.alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document's text is, learnt from all but a held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score_texts(load_table(spark, tables_dir, "documents"), held_out)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts that tell of bad text for every document, and whether it is worth keeping."""
    docs = load_table(spark, tables_dir, "documents")
    return quality_rules.judge_quality(docs, quality_rules.language_references(docs))
