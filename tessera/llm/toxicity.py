"""Toxicity scores from class-conditional Kneser-Ney models.

Two models of how words are spelled are learnt, one from toxic and one from
ordinary texts.  Each predicts a letter from the letters of its word so far.
Counts are discounted, and both models back off to the same counts, those of both
classes in the same context.  What a class has seldom seen is thus judged nearly
alike by both and says little, while spellings that mark toxic words stand out,
also in inflected and compound forms and in languages with few toxic examples.

A text's score rests on the difference of the two log-likelihoods, for the whole
text and for its most toxic words, each divided by its length.  A logistic curve
fitted on labelled texts that the models haven't seen turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import mix, prefix_sums, signed, slices, span_hashes, text_bytes
from tessera.session import shared_dir

#: Labelled texts that are read at most, about; a quarter of them fit the curve.
SAMPLE_TEXTS = 20_000
#: Letters of context, with the word's start.
CONTEXT = 9
DISCOUNT = 0.75
#: Weight of the shared counts, in letters.
BACKOFF = 1.0
CELLS = 1 << 22
EVIDENCE = ("peak", "densest", "marked", "words", "whole", "raised")

_codes = mix(np.arange(1, 257, dtype=np.uint64))
_fold = np.arange(256, dtype=np.uint8)
_fold[65:91] += 32
_letter = np.zeros(256, bool)
_letter[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_fold[~_letter[_fold]] = 32


def _spellings(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """For each letter: text, word, and hashes of its context with and without it."""
    data, edges = text_bytes(texts)
    # A space before each text keeps words of neighbours apart.
    data = np.insert(_fold[data], edges[:-1], 32)
    at = np.flatnonzero(data != 32)
    starts = np.flatnonzero(data[at - 1] == 32)
    word = np.cumsum(data[at - 1] == 32) - 1
    begin = np.maximum(at[starts][word] - 1, at - CONTEXT) if len(at) else at
    sums = prefix_sums(_codes[data])
    text = np.searchsorted(edges[:-1] + np.arange(len(texts)), at, "right") - 1
    return text, word, span_hashes(sums, begin, at + 1), span_hashes(sums, begin, at)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (piece for whole in batches for piece in slices(whole, "text")):
        text, _, gram, context = _spellings(batch["text"])
        toxic = np.array(batch["toxic"], np.int64)[text]
        one, at, back = np.unique(gram, return_index=True, return_inverse=True)
        yield pa.record_batch(
            [signed(one), signed(context[at]),
             *(pa.array(np.bincount(back, toxic == k, len(one)).astype(np.int64)) for k in (1, 0))],
            names=["gram", "context", "toxic", "ordinary"],
        )


def _log_ratios(labelled: DataFrame) -> np.ndarray:
    """log P(toxic) - log P(ordinary) of letters in their context, by hash cell."""
    grams = (
        labelled.mapInArrow(_counts, "gram long, context long, toxic long, ordinary long")
        .groupBy("gram", "context")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
        .checkpoint()
    )
    contexts = grams.groupBy("context").agg(
        F.sum("toxic").alias("n_toxic"), F.sum("ordinary").alias("n_ordinary")
    )
    shared = (F.col("toxic") + F.col("ordinary")) / (F.col("n_toxic") + F.col("n_ordinary"))

    def likelihood(kind: str):
        """A letter's count in a class, against what both classes together let expect."""
        expected = F.col(f"n_{kind}") * shared
        return (F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0)) + BACKOFF) / (expected + BACKOFF)

    # Of letters that share a cell, the one that tells most stands for all.
    found = (
        grams.join(contexts, "context")
        .select(F.pmod("gram", F.lit(CELLS)).alias("cell"),
                F.log(likelihood("toxic") / likelihood("ordinary")).cast("float").alias("r"))
        .where("abs(r) > 0.02")
        .groupBy("cell").agg(F.max(F.struct(F.abs("r"), "r"))["r"].alias("r"))
        .toArrow()
    )
    ratios = np.zeros(CELLS, np.float16)
    ratios[np.array(found["cell"])] = np.array(found["r"])
    return ratios


def _evidence(texts: pa.Array, ratios: np.ndarray) -> np.ndarray:
    """Length-normalised log-likelihood differences of texts, a row for each."""
    text, word, gram, _ = _spellings(texts)
    result = np.zeros((len(texts), len(EVIDENCE)))
    if not len(text):
        return result
    cell = (gram & np.uint64(CELLS - 1)).astype(np.int64)
    ratio = ratios[cell].astype(np.float64)
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    words, owner = np.add.reduceat(ratio, starts), text[starts]
    size = np.diff(np.append(starts, len(word)))
    firsts = np.flatnonzero(np.diff(owner, prepend=-1))
    own, count = owner[firsts], np.diff(np.append(firsts, len(owner)))
    result[own, 0] = np.maximum.reduceat(words / np.sqrt(size), firsts)
    result[own, 1] = np.maximum.reduceat(words / size, firsts)
    result[own, 2] = np.add.reduceat(np.maximum(words - 3, 0), firsts) / np.sqrt(count)
    result[own, 3] = np.log(count)
    # The whole text: its difference for each letter, and for each word.
    letters = np.add.reduceat(size, firsts)
    whole = np.add.reduceat(words, firsts)
    result[own, 4] = 10 * whole / letters
    result[own, 5] = np.add.reduceat(np.maximum(words - 1, 0), firsts) / count
    return result


def _curve(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method."""
    inputs = np.column_stack([np.ones(len(evidence)), evidence])
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (toxic - p) - 0.01 * weights
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.01 * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Score ``docs`` (``doc_id``, ``text``), learning from ``labelled`` (``text``, ``toxic``).

    Returns a row per document: ``doc_id`` and ``score``, the probability that it is
    toxic.  The model is fitted on about ``SAMPLE_TEXTS`` labelled rows at most,
    chosen by a hash of their text; every document is scored in full.  NULL and
    empty texts get the score of a text without evidence, and with no labelled
    rows of both classes every score is 0.  Repeated rows are scored alike.
    """
    shared_dir(docs.sparkSession)
    usable = labelled.where("text IS NOT NULL AND toxic IN (0, 1)").select(
        "text", F.col("toxic").cast("long"), F.xxhash64("text").alias("mark")
    )
    parts = 1 + usable.count() // SAMPLE_TEXTS
    sample = usable.where(F.pmod("mark", F.lit(parts)) == 0)
    fits_curve = F.pmod(F.shiftright("mark", 32), F.lit(4)) == 0
    ratios = _log_ratios(sample.where(~fits_curve).select("text", "toxic"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole, "text")):
            rows = _evidence(batch["text"], ratios)
            yield pa.record_batch([batch["toxic"], *map(pa.array, rows.T)],
                                  names=["toxic", *EVIDENCE])

    fitted = sample.where(fits_curve).select("text", "toxic").mapInArrow(
        weigh, "toxic long, " + ", ".join(f"{name} double" for name in EVIDENCE)
    ).toPandas()
    curve = None
    if fitted["toxic"].nunique() == 2:
        curve = _curve(fitted[list(EVIDENCE)].to_numpy(), fitted["toxic"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole, "text")):
            scores = np.zeros(batch.num_rows)
            if curve is not None:
                raw = curve[0] + _evidence(batch["text"], ratios) @ curve[1:]
                scores = 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
            yield pa.record_batch([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double"
    )
