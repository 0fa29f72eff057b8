"""Turns raw documents into a training mix, in five stages.

Every stage takes ``(spark, docs, tables_dir)`` and returns the documents that it
keeps, with all their columns.  Each result is written as Parquet and read again
by the next stage, so a lost executor costs one stage at most.

Documents are told apart by ``doc_id``: rows that share one stay or go together, and
rows without one stay until the mix.  An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import benchmark_leaks
from tessera.llm.exact_duplicates import exact_duplicates
from tessera.llm.language_id import identify_languages, train_languages
from tessera.llm.mixing import mixed_documents
from tessera.llm.near_duplicates import near_duplicate_groups
from tessera.operators.joins import bounded_side
from tessera.session import fresh_dir, load_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the ``doc_id`` values in ``dropped``; rows without one stay."""
    ids, _ = bounded_side(dropped.select("doc_id").distinct())
    return docs.join(ids, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language that the collection has labels for.

    Those without text, or without a letter in it, are in none.
    """
    evidence = docs.select(
        F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"),
        F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"),
    )
    found = identify_languages(evidence, train_languages(docs))
    return _without(docs, found.where("language IS NULL").withColumnRenamed("id", "doc_id"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the fullest of the documents with equal text, which may be none at all."""
    return _without(docs, exact_duplicates(docs).where("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; texts without words have none."""
    return _without(docs, near_duplicate_groups(docs).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark; items without words are in none."""
    return _without(docs, benchmark_leaks(docs, load_table(spark, tables_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until their sources have the wanted shares.

    Documents without words add nothing to a share and aren't taken.
    """
    return mixed_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = load_table(spark, tables_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
