"""Corpus jobs: product-name characters and document anagrams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.text import characters
from tessera.operators.text import anagram_groups as group_anagrams
from tessera.operators.text import token_counts
from tessera.session import load_table

PRODUCT_NAME_CHAR_FREQUENCY_SQL = r"""
SELECT ch AS "char", count(*) AS count FROM (
  SELECT unnest(regexp_extract_all(product_name, '(?s).')) AS ch FROM product_catalog)
GROUP BY ch
"""


def product_name_char_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every character over all product names."""
    catalog = load_table(spark, tables_dir, "product_catalog")
    return token_counts(catalog, characters("product_name"), "char")


ANAGRAM_GROUPS_SQL = r"""
WITH w AS (
  SELECT DISTINCT unnest(regexp_extract_all(text, '[^\s\v\x{85}\p{Z}]+')) AS word
  FROM documents),
s AS (
  SELECT word, array_to_string(list_sort(regexp_extract_all(word, '(?s).')), '') AS signature
  FROM w)
SELECT signature, list_sort(list(word)) AS words, count(*)::INTEGER AS n_words
FROM s GROUP BY signature HAVING count(*) >= 2
"""


def anagram_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of distinct corpus words that are anagrams of each other."""
    docs = load_table(spark, tables_dir, "documents")
    return group_anagrams(docs, "text").select("signature", "words", "n_words")
