"""Corpus statistics over text columns: token counts and anagram groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import sorted_characters, words


def token_counts(df: DataFrame, tokens: Column, name: str, count_name: str = "count") -> DataFrame:
    """Occurrences of each token over all rows; ``tokens`` is an array column.

    The explode stays in the scan stage and the count is partially
    aggregated there, so common tokens shrink before the shuffle.
    """
    return (
        df.select(F.explode(tokens).alias(name))
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def anagram_groups(df: DataFrame, text: str) -> DataFrame:
    """Groups of two or more distinct words holding the same code points.

    Words are deduplicated before grouping; each group lists its words
    sorted ascending.
    """
    distinct_words = df.select(F.explode(words(text)).alias("word")).distinct()
    keyed = distinct_words.withColumn("signature", sorted_characters("word"))
    grouped = keyed.groupBy("signature").agg(
        F.sort_array(F.collect_list("word")).alias("words")
    )
    return grouped.withColumn("n_words", F.size("words").cast("int")).where(
        F.col("n_words") >= 2
    )
