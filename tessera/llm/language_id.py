"""Language identification by Bayesian fusion of independent evidence.

Four sources speak for a text's language: its bytes, the language that its
markup or record declares, the suffix of its address and its host.  The text's
likelihood under each language comes from byte-triple counts.  Priors come from
grouped aggregation: all texts' first guesses are summed by host, by address
suffix and overall, and each level is smoothed by the one above, so a host with
few pages leans on its suffix and a new suffix on the whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import SMALL_SLICE_BYTES, slices, text_bytes
from tessera.operators.joins import attach
from tessera.session import shared_dir

CELLS = 1 << 15
#: How often a declared language is right, and rows' worth of the level above.
TRUST = 0.9
SMOOTHING = 10.0
#: Neighbouring triples overlap, so each counts as a third of a piece of evidence.
OVERLAP = 3.0


#: Letters in lower case; ASCII digits, signs and white space say nothing.
_letters = np.arange(256, dtype=np.uint32)
_letters[65:91] += 32
_letters[[*range(65), *range(91, 97), *range(123, 128)]] = 32


def _triples(data: np.ndarray) -> np.ndarray:
    """Cell of the byte triple starting at each byte."""
    low = _letters[data]
    low = np.concatenate([low, np.full(2, 32, np.uint32)])
    key = (low[:-2] << np.uint32(16)) | (low[1:-1] << np.uint32(8)) | low[2:]
    return (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15)


def train_languages(texts: DataFrame) -> dict[str, np.ndarray]:
    """Log-probabilities of byte triples by language, from all labelled ``texts``.

    Takes ``text`` and ``lang``; rows without either are left out.  The counts
    are summed by Spark; the model has ``CELLS`` numbers a language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in (piece for whole in batches for piece in slices(whole, "text", SMALL_SLICE_BYTES)):
            for lang in batch["lang"].unique().to_pylist():
                rows = batch.filter(pa.compute.equal(batch["lang"], lang))
                found = np.bincount(_triples(text_bytes(rows["text"])[0]), minlength=CELLS)
                totals[lang] = totals.get(lang, 0) + found
        for lang, found in totals.items():
            cells = np.flatnonzero(found)
            yield pa.record_batch(
                [pa.array([lang] * len(cells)), pa.array(cells), pa.array(found[cells])],
                names=["lang", "cell", "n"],
            )

    counts = (
        texts.select("text", "lang")
        .where("text <> '' AND lang <> ''")
        .mapInArrow(count, "lang string, cell long, n long")
        .groupBy("lang", "cell")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    model = {}
    for lang, own in counts.groupby("lang"):
        cells = np.full(CELLS, 0.5)
        cells[own["cell"]] += own["n"]
        model[lang] = np.log(cells / cells.sum()).astype(np.float32)
    return model


def identify_languages(items: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Name the language of ``items`` (``id``, ``text``, ``declared``, ``suffix``, ``host``).

    Returns ``id``, ``language``, ``probability`` and ``text_language`` (by the
    text alone).  ``language`` is NULL for texts without letters and for those
    that fit every language worse than evenly spread triples would.  A NULL
    ``declared``, ``suffix`` or ``host`` is no evidence.  With an empty ``model``
    every language is NULL.  Repeated rows are judged alike.
    """
    shared_dir(items.sparkSession)
    langs = sorted(model)
    if not langs:
        return items.select("id", F.lit(None).cast("string").alias("language"),
                            F.lit(0.0).alias("probability"),
                            F.lit(None).cast("string").alias("text_language"))
    known = F.array(*[F.lit(lang) for lang in langs])
    scored = items.select(
        "id", F.coalesce("text", F.lit("")).alias("text"),
        F.lower(F.substring("declared", 1, 2)).alias("declared"), "suffix", "host",
    ).mapInArrow(
        _likelihoods(np.stack([model[lang] for lang in langs])),
        "id long, declared string, suffix string, host string, fits boolean, scores array<double>",
    )
    wrong = (1 - TRUST) / max(len(langs) - 1, 1)
    declared = F.transform(known, lambda lang: F.when(
        F.array_contains(known, F.col("declared")),
        F.when(lang == F.col("declared"), TRUST).otherwise(wrong)).otherwise(1.0))
    first = scored.withColumn(
        "guess", _posterior("scores", declared)
    ).checkpoint()
    heard = first.where("fits")

    def summed(*keys: str) -> DataFrame:
        return heard.groupBy(*keys).agg(
            F.array(*[F.sum(F.col("guess")[i]) for i in range(len(langs))]).alias(
                "_".join(["n", *keys[-1:]]))
        )

    whole = summed().first()[0]
    total = [(n or 0.0) + 1.0 for n in whole]
    overall = F.array(*[F.lit(n / sum(total)) for n in total])
    placed = attach(first, summed("suffix"), ["suffix"], how="left")
    placed = attach(placed, summed("suffix", "host"), ["suffix", "host"], how="left")
    by_suffix = _smoothed("n_suffix", F.col("suffix"), overall)
    fused = placed.withColumn("prior", by_suffix).withColumn(
        "prior", _smoothed("n_host", F.col("host"), F.col("prior"))
    ).withColumn("both", F.zip_with("prior", declared, lambda p, d: p * d)).withColumn(
        "posterior", _posterior("scores", F.col("both"))
    )

    def best(values: str) -> Column:
        at = F.array_position(values, F.array_max(values)).cast("int")
        return F.when(F.col("fits"), F.get(known, at - 1))

    return fused.select(
        "id", best("posterior").alias("language"),
        F.when(F.col("fits"), F.array_max("posterior")).otherwise(0.0).alias("probability"),
        best("scores").alias("text_language"),
    )


def _smoothed(counts: str, key: Column, above: Column) -> Column:
    """Shares of a row's group without the row itself, leaning on the level above."""
    own = F.when(F.col("fits"), F.col("guess")).otherwise(F.transform("guess", lambda g: g * 0))
    others = F.zip_with(counts, own, lambda n, g: F.greatest(n - g, F.lit(0.0)))
    size = F.aggregate(others, F.lit(0.0), lambda a, b: a + b)
    shares = F.zip_with(others, above, lambda n, p: (n + p * SMOOTHING) / (size + SMOOTHING))
    return F.when(key.isNull() | F.col(counts).isNull(), above).otherwise(shares)


def _posterior(scores: str, prior: Column) -> Column:
    joint = F.zip_with(scores, prior, lambda s, p: F.exp(s) * p)
    total = F.aggregate(joint, F.lit(0.0), lambda a, b: a + b)
    return F.transform(joint, lambda j: j / total)


def _likelihoods(table: np.ndarray):
    even = -np.log(CELLS)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole, "text", SMALL_SLICE_BYTES)):
            data, edges = text_bytes(batch["text"])
            cells, size = _triples(data), np.diff(edges)
            full = np.flatnonzero(size)
            sums = np.zeros((batch.num_rows, len(table)))
            for i, own in enumerate(table):
                if len(full):
                    sums[full, i] = np.add.reduceat(own[cells].astype(np.float64), edges[full])
            letters = pa.compute.match_substring_regex(batch["text"], r"\p{L}")
            fits = (sums.max(axis=1) > even * size) & np.array(letters)
            # Relative to the best and within reach of exp().
            sums = np.maximum((sums - sums.max(axis=1, keepdims=True)) / OVERLAP, -600)
            lists = np.arange(batch.num_rows + 1, dtype=np.int32) * len(table)
            yield pa.record_batch(
                [batch["id"].cast(pa.int64()), batch["declared"], batch["suffix"], batch["host"],
                 pa.array(fits), pa.ListArray.from_arrays(pa.array(lists), pa.array(sums.ravel()))],
                names=["id", "declared", "suffix", "host", "fits", "scores"],
            )

    return score


def address_suffix(url: Column) -> Column:
    """Last part of an address's host name, such as ``de``; NULL without one."""
    found = F.regexp_extract(url, r"^[a-zA-Z]+://[^/:?#]*\.([^./:?#]+)", 1)
    return F.when(found != "", F.lower(found))


def markup_language(page: Column) -> Column:
    """Language that a page's ``html`` element declares; NULL without one."""
    found = F.regexp_extract(page, r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]{2})""", 1)
    return F.when(found != "", F.lower(found))
