"""Text scores from a Katz backoff model over pairs of words.

The probability of a word after another comes from how often the pair occurs,
reduced by Good-Turing discounts.  What the discounts free goes to the words not
seen there, in proportion to their own probabilities; each word's backoff weight
makes its distribution sum to one exactly.  Words are backed off to in the same
way, down to words that were never seen.

Counts cover the whole training part, pairs seen once included, and lie in tables
partitioned by the order of their n-grams, which grow with the corpus.  A text's score
is a sum of two kinds of terms: each word has one, as if it and its successor were
backed off to, and each known pair has a gain over that.  Terms of the ``HEAD`` most
frequent words and pairs are sent to all tasks.  For all others, blocks of texts ask
the buckets that the terms are dealt into, and add up the answers.  Where the line
between them runs changes the cost, never a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.packed import deal, gathered, pack, unpack
from tessera.llm.words import mix, slices, word_hashes
from tessera.session import fresh_dir

#: Words, and pairs, whose terms every task holds at most.
HEAD = 1 << 19
#: Training tokens for each bucket of terms, which a task holds whole.
BUCKET_TOKENS = 1 << 21
#: Bytes of text whose words and pairs are counted, and asked for, together.
BLOCK_BYTES = 8 << 20
#: Counts above this are reliable and not discounted.
RELIABLE = 5
#: Word hashes have the top bit set: as ``long`` they are negative, unlike the places
#: that stand for frequent words.
_RARE = np.uint64(1 << 63)
#: Stands for the end of a text.
END = np.uint64(1) | _RARE
#: Bits of a frequent word's place within a pair's key.
PLACE_BITS = 20

_SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
_ASKED = ("bucket long, size long, key binary, text binary, block long,"
          f" texts array<struct<{_SCORED.replace(' ', ': ').replace(',: ', ', ')}>>")
_ANSWERED = _ASKED.replace("bucket long, ", "").replace("key binary", "known binary, base binary, gain binary")


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and each text's first token."""
    words, first = word_hashes(texts)
    return np.insert(words | _RARE, first[1:], END), first + np.arange(len(first))


def good_turing(counts_of_counts: dict[int, int]) -> np.ndarray:
    """Discounts for counts 0 to ``RELIABLE``, by how many n-grams occur so often."""
    n = [0.0, *(float(counts_of_counts.get(r, 0)) for r in range(1, RELIABLE + 2))]
    factors = np.ones(RELIABLE + 1)
    if all(n[1:]):
        rest = (RELIABLE + 1) * n[RELIABLE + 1] / n[1]
        for r in range(1, RELIABLE + 1):
            factor = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if rest < 1 else 1.0
            factors[r] = factor if 0 < factor < 1 else 1.0
    return factors


@dataclass
class FrequentTerms:
    """Terms of frequent words and pairs, in arrays sorted by key, and of unknown words."""

    words: np.ndarray
    base: np.ndarray
    terms: np.ndarray
    pairs: np.ndarray
    gains: np.ndarray
    unknown_base: float
    unknown_term: float


@dataclass
class PairRates:
    """What gives the gain of a pair of frequent words from its count."""

    factors: np.ndarray
    step: np.ndarray
    single: np.ndarray

    def gains(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        own = counts * np.where(counts <= RELIABLE, self.factors[np.minimum(counts, RELIABLE)], 1.0)
        return np.log10(own) + self.step[keys >> PLACE_BITS] - self.single[keys & ((1 << PLACE_BITS) - 1)]


def pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """One number for each pair: both places if it has them, or else a hash."""
    hashed = mix(before.view(np.uint64) * np.uint64(3) + after.view(np.uint64)) | _RARE
    return np.where((before >= 0) & (after >= 0), (before << PLACE_BITS) | after, hashed.view(np.int64))


def codes(words: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The place of each token among the sorted ``words``, or else its own hash."""
    at = _find(words, tokens)
    return np.where(at >= 0, at, tokens.view(np.int64))


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted value among the sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _discounted(count: str, factors: np.ndarray) -> Column:
    found = F.col(count).cast("double")
    for r in range(1, RELIABLE + 1):
        found = F.when(F.col(count) == r, F.lit(float(factors[r] * r))).otherwise(found)
    return found


def _counts_of_counts(counts: DataFrame) -> dict[int, int]:
    few = counts.where(F.col("count") <= RELIABLE + 1)
    return {r["count"]: r["n"] for r in few.groupBy("count").agg(F.count("*").alias("n")).collect()}


def _frequent(counts: DataFrame, limit: int) -> int:
    """The lowest power of two that at most ``limit`` counts reach."""
    bits = F.length(F.bin("count")).alias("bits")
    sizes = {r["bits"]: r["n"] for r in counts.groupBy(bits).agg(F.count("*").alias("n")).collect()}
    total, least = 0, 1 << max(sizes, default=0)
    for size in sorted(sizes, reverse=True):
        total += sizes[size]
        if total > limit:
            break
        least = 1 << (size - 1)
    return least


def score_texts(docs: DataFrame, held_out: Column, head: int = HEAD) -> DataFrame:
    """Score ``docs`` (``doc_id``, ``text``), learning from rows that aren't ``held_out``.

    Returns a row per document: ``doc_id``, ``held_out``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens that occur in the training part), ``train_tokens``,
    ``base_score`` (words by their own smoothed counts) and ``score`` (log10
    probability of the text).  NULL counts as an empty text, which has one token,
    its end.  Without training rows all words are equally unlikely.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "ngrams")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = texts.where("NOT held_out").select("text")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counts = stored("n=1", training.mapInArrow(_word_counts, "gram long, count long")
                    .groupBy("gram").agg(F.sum("count").alias("count")))
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    buckets = 1 + tokens // BUCKET_TOKENS
    room = tokens + 0.5 * (distinct + 1)
    of_words = _counts_of_counts(counts)
    factors = good_turing(of_words)
    # What the discounts free, or else one token's share, is for words never seen.
    # Once-seen words tell how many those are.
    freed = sum((1 - factors[r]) * r * of_words.get(r, 0) for r in range(1, RELIABLE + 1))
    unseen = 0.0 if freed else min(0.5, 1 / (tokens + 1))
    unknown = float(np.log10(max(freed / max(tokens, 1), unseen) / max(of_words.get(1, 0), 1)))
    single = F.log10(_discounted("count", factors) / max(tokens, 1) * (1 - unseen))
    base = F.log10((F.col("count") + 0.5) / room)

    # Frequent words are named by their place from here on.
    words = counts.withColumn("single", single).withColumn("base", base)
    least = _frequent(counts, head)
    top = words.where(F.col("count") >= least).select("gram", "single", "base").toArrow().combine_chunks()
    top = top.take(pa.array(np.argsort(np.array(top["gram"], np.int64).view(np.uint64))))
    grams = np.array(top["gram"], np.int64).view(np.uint64)
    singles = np.array(top["single"], float)

    # Tasks look up frequent words in arrays.  A broadcast join would build a table of
    # them in the driver each time, and in an ordinary one they'd hold most rows.
    pairs = stored("n=2", training.mapInArrow(
        _pair_counts(grams, buckets),
        "bucket long, size long, pair binary, after binary, count binary")
        .groupBy("bucket").applyInArrow(
            _merged(singles), "before long, after long, count long, single double"))
    of_pairs = good_turing(_counts_of_counts(pairs))
    rare = words.where(F.col("count") < least).select(F.col("gram").alias("after"), "single")
    rated = pairs.where("after >= 0").unionByName(
        pairs.where("after < 0").drop("single").join(rare, "after")
    ).withColumn("own", _discounted("count", of_pairs))
    contexts = stored("contexts", _backoff(
        rated.groupBy("before").agg(F.sum("own").alias("given"),
                                    F.sum(F.pow(F.lit(10.0), "single")).alias("others"))
        .join(counts.mapInArrow(_coded(grams), "before long, count long"), "before")))

    backoff, step = np.zeros(len(grams)), np.zeros(len(grams))
    weights = contexts.where("before >= 0").select("before", "backoff", "step").toArrow()
    backoff[np.array(weights["before"], np.int64)] = np.array(weights["backoff"], float)
    step[np.array(weights["before"], np.int64)] = np.array(weights["step"], float)
    rates = PairRates(of_pairs, step, singles)
    placed = (F.col("before") >= 0) & (F.col("after") >= 0)
    often = _frequent(pairs, head)
    best = pairs.where(placed & (F.col("count") >= often)).toArrow()
    keys = np.array(best["before"], np.int64) << PLACE_BITS | np.array(best["after"], np.int64)
    order = np.argsort(keys)
    unknown_base = float(np.log10(0.5 / room))
    terms = FrequentTerms(
        grams, np.array(top["base"], float), singles + backoff,
        keys[order], rates.gains(keys, np.array(best["count"], np.int64))[order],
        unknown_base, unknown)

    # Rare words count as unknown at first; their rows hold the difference.
    # Every word has a successor, but for ends.
    ends = counts.where((F.col("gram") == int(END.view(np.int64))) & (F.col("count") < least)).select(
        "gram", F.lit(0.0), "count")
    none = F.lit(0).cast("long").alias("count")
    gain = F.log10("own") - F.col("single")
    rest = (
        pairs.where(placed & (F.col("count") < often)).select("before", "after", F.lit(0.0).alias("gain"), "count")
        .union(rated.where("before >= 0 AND after < 0").select("before", "after", gain, none))
        .union(rated.where("before < 0").join(contexts.where("before < 0").select("before", "step"), "before")
               .select("before", "after", gain + F.col("step"), none))
        .union(contexts.select("before", "backoff", "count").where("before < 0")
               .union(ends).select(F.lit(None).cast("long"), "before", single + F.col("backoff") - unknown, "count"))
    )
    model = rest.mapInArrow(_dealt_terms(step, buckets),
                            "bucket long, size long, key binary, gain binary, count binary")
    asked = texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(_ask(terms, buckets), _ASKED)
    return (
        asked.groupBy("bucket").cogroup(model.groupBy("bucket")).applyInArrow(_answer(rates), _ANSWERED)
        .groupBy("block").applyInArrow(_totals, _SCORED)
        .select("doc_id", "held_out", "n_tokens", "n_known",
                F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
    )


def _backoff(contexts: DataFrame) -> DataFrame:
    """Backoff weights of words (``before``, ``count``) whose known successors have the
    discounted counts ``given`` and, by themselves, the probability ``others``.

    ``step`` turns a successor's discounted count into its gain.
    """
    # Even after words whose successors are all reliable something is left.
    left = F.greatest(1 - F.col("given") / F.col("count"), 1 / (F.col("count") + 1))
    return contexts.withColumn("left", left).select(
        "before",
        F.log10(F.col("left") / F.greatest(1 - F.col("others"), F.lit(1e-12))).alias("backoff"),
        F.log10((1 - F.col("left")) / F.col("given")).alias("share"), "count",
    ).select("before", "count", "backoff", (F.col("share") - F.col("backoff")).alias("step"))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (piece for whole in batches for piece in slices(whole, "text", BLOCK_BYTES)):
        grams, counts = np.unique(_tokens(batch["text"])[0], return_counts=True)
        yield pa.record_batch([pa.array(grams.view(np.int64)), pa.array(counts)],
                              names=["gram", "count"])


def _coded(words: np.ndarray):
    """Names each word as pairs do."""
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = np.array(batch["gram"], np.int64).view(np.uint64)
            yield pa.record_batch([pa.array(codes(words, grams)), batch["count"]], names=["before", "count"])

    return named


def _neighbours(code: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where ``code`` has a token that another one precedes in its text."""
    paired = np.ones(len(code), bool)
    paired[first[:-1]] = False
    return np.flatnonzero(paired)


def _pair_counts(words: np.ndarray, buckets: int):
    """Counts pairs of neighbours within texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole, "text", BLOCK_BYTES)):
            tokens, first = _tokens(batch["text"])
            code = codes(words, tokens)
            after = _neighbours(code, first)
            keys, at, counts = np.unique(pair_keys(code[after - 1], code[after]),
                                         return_index=True, return_counts=True)
            # Pairs with a rare word send both words; for others the key tells them.
            before, after = code[after[at] - 1], code[after[at]]
            yield deal(keys, buckets, pair=np.where(keys < 0, before, keys),
                       after=np.where(keys < 0, after, 0), count=counts)

    return count


def _merged(singles: np.ndarray):
    """The pairs of a bucket, each with its count in the whole training part.

    Those that end in a frequent word also get its own log10 probability.
    """
    def merge(blocks: pa.Table) -> pa.Table:
        sizes = blocks["size"].to_pylist()
        before, after = unpack(blocks["pair"], sizes), unpack(blocks["after"], sizes)
        placed = (before >= 0) & (after >= 0)
        after[placed] = before[placed] & ((1 << PLACE_BITS) - 1)
        before[placed] >>= PLACE_BITS
        _, first, at = np.unique(pair_keys(before, after), return_index=True, return_inverse=True)
        counts = np.bincount(at, unpack(blocks["count"], sizes), len(first)).astype(np.int64)
        before, after = before[first], after[first]
        single = np.zeros(len(after))
        single[after >= 0] = singles[after[after >= 0]]
        return pa.table({"before": before, "after": after, "count": counts,
                         "single": pa.array(single, mask=after < 0)})

    return merge


def _dealt_terms(step: np.ndarray, buckets: int):
    """Deals pairs, and rare words (without a word ``before``), into buckets.

    Pairs of frequent words have a count, pairs with a rare one a gain, and words both.
    ``step`` is still to be added where only the first word of a pair is frequent.
    """
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in gathered(batches):
            after, alone = np.array(rows["after"], np.int64), np.array(pc.is_null(rows["before"]))
            before = np.array(pc.fill_null(rows["before"], 0), np.int64)
            key = np.where(alone, after, pair_keys(before, after))
            gain, half = np.array(rows["gain"], float).copy(), ~alone & (before >= 0) & (after < 0)
            gain[half] += step[before[half]]
            yield deal(key, buckets, key=key, gain=gain,
                       count=np.array(rows["count"], np.int64))

    return terms


def _ask(model: FrequentTerms, buckets: int):
    """Adds up the frequent terms of a block of texts, and asks each bucket for others."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole, "text", BLOCK_BYTES)):
            tokens, first = _tokens(batch["text"])
            starts, code = first[:-1], codes(model.words, tokens)
            text = np.repeat(np.arange(batch.num_rows), np.diff(first))
            known = code >= 0
            base = np.full(len(code), model.unknown_base)
            score = np.full(len(code), model.unknown_term)
            base[known], score[known] = model.base[code[known]], model.terms[code[known]]
            after = _neighbours(code, first)
            pairs = pair_keys(code[after - 1], code[after])
            at = _find(model.pairs, pairs)
            score[after[at >= 0]] += model.gains[at[at >= 0]]
            wanted = np.concatenate([code[~known], pairs[at < 0]])
            asked = deal(wanted, buckets, key=wanted,
                         text=np.concatenate([text[~known], text[after[at < 0]]]))
            block = batch["row"][0]
            yield pa.record_batch([*asked.columns, pa.repeat(block, asked.num_rows),
                                   pa.nulls(asked.num_rows, _texts_type)], names=_ask_names)
            texts = pa.StructArray.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(np.diff(first)),
                 pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                 pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(score, starts))],
                fields=list(_texts_type.value_type))
            # The texts' own sums pass through any bucket on their way to the answers.
            yield pa.record_batch(
                [pa.array([block.as_py() % buckets]), pa.array([0]), *[pa.nulls(1, pa.binary())] * 2,
                 pa.repeat(block, 1), pa.ListArray.from_arrays([0, len(texts)], texts, _texts_type)],
                names=_ask_names)

    return ask


_ask_names = ["bucket", "size", "key", "text", "block", "texts"]
_texts_type = pa.list_(pa.struct([
    ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
    ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]))


def _answer(rates: PairRates):
    """What the terms of one bucket add to each text of the blocks that asked."""
    def answer_all(asked: pa.Table, terms: pa.Table) -> pa.Table:
        sizes = terms["size"].to_pylist()
        keys = unpack(terms["key"], sizes)
        order = np.argsort(keys)
        keys, gains = keys[order], unpack(terms["gain"], sizes, float)[order]
        counts = unpack(terms["count"], sizes)[order]
        placed = keys >= 0
        gains[placed] = rates.gains(keys[placed], counts[placed])
        counts[placed] = 0
        answers = []
        for i, size in enumerate(asked["size"].to_pylist()):
            answer = {"size": 0, "block": asked["block"][i].as_py()}
            if size:
                at = _find(keys, unpack(asked["key"][i : i + 1], [size]))
                hit = at >= 0
                text, at = unpack(asked["text"][i : i + 1], [size])[hit], at[hit]
                text, place = np.unique(text, return_inverse=True)
                answer |= {"size": len(text), "text": pack(text)} | {
                    name: pack(np.bincount(place, values, len(text))) for name, values in (
                        ("known", counts[at] > 0), ("base", np.log10(2 * counts[at] + 1)), ("gain", gains[at]))}
            answers.append(answer)
        table = pa.Table.from_pylist(answers, pa.schema(
            [("size", pa.int64()), *[(c, pa.binary()) for c in ("known", "base", "gain", "text")], ("block", pa.int64())]))
        return table.append_column("texts", asked["texts"])

    return answer_all


def _totals(answers: pa.Table) -> pa.Table:
    """A block's texts with all that the buckets answered."""
    texts = pa.Table.from_struct_array(pa.chunked_array(
        [chunk.flatten() for chunk in answers["texts"].chunks], _texts_type.value_type))
    answers = answers.filter(pc.greater(answers["size"], 0))
    sizes = answers["size"].to_pylist()
    text = unpack(answers["text"], sizes)
    for total, name in (("n_known", "known"), ("base_score", "base"), ("score", "gain")):
        at = texts.column_names.index(total)
        added = np.bincount(text, unpack(answers[name], sizes, float), texts.num_rows)
        whole = np.array(texts[total]) + added.astype(np.array(texts[total]).dtype)
        texts = texts.set_column(at, total, pa.array(whole))
    return texts
