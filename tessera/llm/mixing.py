"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix equally often: target words
over available words.  The documents of a source stand in a row, by size, and
their expected copies are summed along it from one random offset.  A document is
emitted once for each whole number that the sum crosses.  So every document
comes out within one copy of its expectation, and because neighbours in the row
have about the same size, the words taken stay within about one document of the
target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import bounded_side
from tessera.operators.ordering import number_rows
from tessera.session import shared_dir

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEED = 17
_WORD = r"[^\x20\x09-\x0D]+"


def words_in(text: Column) -> Column:
    """Number of words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Words that each source should give (``source``, ``source_size`` -> ``target``).

    Sources in code-point order, NULL last, take the ``weights`` in turn and
    share the total size by weight.  No target exceeds ``max_repeats`` times its
    source's size; what is left over is shared again among the others, until
    none is above.
    """
    weight = F.array(*[F.lit(w) for w in weights])
    numbered = number_rows(sizes, [F.col("source").asc_nulls_last()]).select(
        "source",
        "source_size",
        F.get(weight, F.pmod(F.col("position") - 1, F.lit(len(weights))).cast("int")).alias("w"),
        (F.col("source_size") * max_repeats).cast("double").alias("most"),
    ).checkpoint()
    total = numbered.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        # Sources at their limit for this share keep it; the rest divide what remains.
        limited = F.col("w") * share >= F.col("most")
        state = numbered.agg(
            F.sum(F.when(limited, F.col("most")).otherwise(0.0)).alias("fixed"),
            F.sum(F.when(limited, 0).otherwise(F.col("w"))).alias("weight"),
            F.count_if(limited).alias("full"),
        ).first()
        if state["full"] == full or not state["weight"]:
            break
        full, share = state["full"], (total - state["fixed"]) / state["weight"]
    return numbered.select(
        "source", "source_size", F.least(F.col("w") * share, "most").alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Choose how often each document of ``docs`` (``doc_id``, ``text``, ``source``) is taken.

    Returns a row per document: ``doc_id``, ``row_key`` (a hash of the three
    columns), ``size`` in words, ``source_size``, ``target`` (its source's),
    ``copies`` (0 to ``max_repeats``) and ``taken`` (words, repeats counted).
    The same rows and ``seed`` give the same mix.  NULL is a source like any
    other; texts without words add nothing to a mix; an empty table gives an
    empty mix.
    """
    shared_dir(docs.sparkSession)
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        row_key().alias("row_key"),
        "source",
        words_in(F.col("text")).alias("size"),
    )
    ranked = number_rows(sized, [F.col("source").asc_nulls_last(), F.col("size"),
                                 F.col("doc_id"), F.col("row_key")])
    sources = ranked.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("position").alias("first")
    ).checkpoint()
    targets = source_targets(sources.select("source", "source_size"), weights, max_repeats)
    # One row a source, broadcast if there are few, so that a large source isn't
    # gathered in one task.
    plan, _ = bounded_side(
        targets.alias("t")
        .join(sources.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source")))
        .select(F.col("t.source").alias("of"), "t.source_size", "t.target", "s.first")
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    before = F.col("position") - F.col("first")
    crossed = F.floor((before + 1) * rate + offset) - F.floor(before * rate + offset)
    return (
        ranked.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", crossed.cast("int"))
        .select("doc_id", "row_key", "size", "source_size", "target", "copies",
                (F.col("copies") * F.col("size")).alias("taken"))
    )


def row_key() -> Column:
    """Identifies a document's row; rows alike in all three columns share it."""
    return F.xxhash64("doc_id", "source", "text")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, repeated as chosen."""
    copies = (
        mix_sources(docs, **options)
        .groupBy(F.col("row_key").alias("__key"))
        .agg(F.round(F.avg("copies")).cast("int").alias("__copies"))
        .where("__copies > 0")
    )
    return (
        docs.join(copies, row_key() == F.col("__key"))
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
