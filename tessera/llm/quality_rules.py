"""Drops documents whose characters and words aren't spread as in real text.

Each language has two reference histograms, counted over all documents that
declare it: one of character classes and one of its common words.  A document is
held against every language and judged by the one closest to it, so a wrong or
missing declaration does no harm.  The measure is the Jensen-Shannon distance: 0 for
equal histograms, 1 for those with nothing in common.

A short text strays from any reference by chance.  The limits are therefore wider
the fewer words or characters a text has, and texts under ``LEAST_WORDS`` fail outright.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import (
    mix, prefix_sums, signed, slices, span_hashes, text_bytes, word_hashes,
)
from tessera.session import shared_dir

LEAST_WORDS = 50
#: Words in repeated windows, of all words.
MOST_REPEATED_PERCENT = 50
WINDOW = 3
#: A common word makes up at least this share of a language, and a language with a
#: reference this share of all words.  So there are at most 1,000 of each.
COMMON_SHARE = 0.001
#: Limits of both distances for texts without end, and what is added for a text of one
#: word or character.  The addition shrinks with the root of their number.
WORD_LIMIT, WORD_ALLOWANCE = 0.25, 2.0
CLASS_LIMIT, CLASS_ALLOWANCE = 0.25, 1.0

_CLASSES = 10
_SPACE, _LINE_END, _DIGIT, _STOP, _SYMBOL, _MARK, _UPPER, _LOWER, _OTHER = range(1, _CLASSES)
#: The character class that each byte of UTF-8 starts; 0 for bytes within a character.
_class_of = np.full(256, _MARK)
_class_of[:0x20] = _OTHER
_class_of[[0x20, *range(0x09, 0x0E)]] = _SPACE
_class_of[ord("\n")] = _LINE_END
_class_of[ord("0") : ord("9") + 1] = _DIGIT
_class_of[[ord(c) for c in ".,"]] = _STOP
_class_of[[ord(c) for c in "#*$%&|<>"]] = _SYMBOL
_class_of[ord("A") : ord("Z") + 1] = _UPPER
_class_of[ord("a") : ord("z") + 1] = _LOWER
_class_of[0x80:] = _OTHER
_class_of[0x80:0xC0] = 0

#: Counted words that a task holds before it passes them on.
_HELD = 1 << 20
_COUNTS = "lang string, word long, class int, n long"
_JUDGED = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
    " n_repeat_words long, base_failed boolean, kept boolean, reference string,"
    " word_distance double, class_distance double"
)


class Reference(NamedTuple):
    """Histograms of one language; the last share of words is that of all uncommon ones."""

    lang: str
    common: np.ndarray
    word_shares: np.ndarray
    class_shares: np.ndarray


def language_references(docs: DataFrame) -> list[Reference]:
    """Count the references over all of ``docs`` (``lang``, ``text``).

    Rows without a language or text add nothing.  The result is small at any size
    of the input; see ``COMMON_SHARE``.
    """
    shared_dir(docs.sparkSession)
    counts = (
        docs.select(F.col("lang").cast("string").alias("lang"), "text")
        .where("lang IS NOT NULL AND text IS NOT NULL")
        .mapInArrow(_counted, _COUNTS)
        .groupBy("lang", "word", "class")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    totals = counts.where("class IS NULL").groupBy("lang").agg(F.sum("n").alias("words"))
    whole = totals.agg(F.sum("words")).first()[0] or 0
    known = totals.where(F.col("words") >= whole * COMMON_SHARE).where("words > 0")
    rows = (
        counts.join(F.broadcast(known), "lang")
        .where("class IS NOT NULL OR n >= words * " + repr(COMMON_SHARE))
        .collect()
    )
    references = []
    for lang in sorted({r.lang for r in rows}):
        own = [r for r in rows if r.lang == lang]
        words = sorted((r.word & (1 << 64) - 1, r.n / r.words) for r in own if r["class"] is None)
        classes = np.zeros(_CLASSES)
        for r in own:
            if r["class"] is not None:
                classes[r["class"]] = r.n
        shares = np.array([share for _, share in words])
        references.append(Reference(
            lang, np.array([word for word, _ in words], np.uint64),
            np.append(shares, max(0.0, 1 - shares.sum())), classes / classes.sum(),
        ))
    return references


def judge_quality(docs: DataFrame, references: list[Reference]) -> DataFrame:
    """Judge ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns a row per document: ``doc_id``, ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one; blank lines
    don't count), ``n_repeat_words`` (words in windows of three that occur again),
    ``base_failed`` (too few words, or too many repeated), ``kept``, and the closest
    ``reference`` with both distances to it.

    A NULL text counts as empty, and fails for its length.  Without any reference
    only ``base_failed`` decides.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _judged(references), _JUDGED
    )


def _class_counts(texts: pa.Array) -> np.ndarray:
    """How many characters of each class each text has."""
    data, edges = text_bytes(texts)
    row = np.repeat(np.arange(len(texts)) * _CLASSES, np.diff(edges))
    counts = np.bincount(row + _class_of[data], minlength=len(texts) * _CLASSES)
    counts = counts.reshape(len(texts), _CLASSES)
    counts[:, 0] = 0
    return counts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of character classes by language, summed within the task."""
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    classes: dict[str, np.ndarray] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for lang, (words, counts) in held.items():
            yield _count_rows(lang, counts, words=signed(words))
        held.clear()

    for batch in (piece for whole in batches for piece in slices(whole, "text")):
        langs = batch["lang"].dictionary_encode()
        code = langs.indices.to_numpy()
        words, first = word_hashes(batch["text"])
        of_word, by_text = np.repeat(code, np.diff(first)), _class_counts(batch["text"])
        for at, lang in enumerate(langs.dictionary.to_pylist()):
            found, counts = np.unique(words[of_word == at], return_counts=True)
            if lang in held:
                both = np.concatenate([held[lang][0], found])
                found, place = np.unique(both, return_inverse=True)
                counts = np.bincount(place, np.concatenate([held[lang][1], counts])).astype(np.int64)
            held[lang] = found, counts
            classes[lang] = classes.get(lang, 0) + by_text[code == at].sum(axis=0)
        if sum(len(words) for words, _ in held.values()) > _HELD:
            yield from passed_on()
    yield from passed_on()
    for lang, counts in classes.items():
        yield _count_rows(lang, counts, classes=pa.array(range(_CLASSES), pa.int32()))


def _count_rows(lang: str, counts: np.ndarray, words=None, classes=None) -> pa.RecordBatch:
    size = len(counts)
    return pa.record_batch(
        [pa.array([lang] * size, pa.string()), words if words is not None else pa.nulls(size, pa.int64()),
         classes if classes is not None else pa.nulls(size, pa.int32()), pa.array(counts, pa.int64())],
        names=["lang", "word", "class", "n"],
    )


def jensen_shannon(rows: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """The distance of each row of shares from the reference's."""
    middle = (rows + reference) / 2

    def divergence(shares: np.ndarray) -> np.ndarray:
        ratio = np.divide(shares, middle, out=np.ones_like(middle), where=(shares > 0) & (middle > 0))
        return (shares * np.log2(ratio)).sum(axis=1)

    return np.sqrt(np.clip((divergence(rows) + divergence(np.broadcast_to(reference, rows.shape))) / 2, 0, 1))


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _repeated_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, its words in windows that occur more than once in it."""
    count = np.maximum(np.diff(first) - WINDOW + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    starts = np.arange(len(text)) + np.repeat(first[:-1] - np.cumsum(count) + count, count)
    # The text is part of the key, so that windows of different texts differ.
    keys = mix(span_hashes(prefix_sums(words), starts, starts + WINDOW) + mix(text.astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = starts[order[np.append(same, False) | np.insert(same, 0, False)]] if len(keys) else starts
    covered = np.zeros(len(words) + 1, np.int64)
    for step in range(WINDOW):
        covered[again + step + 1] = 1
    return np.diff(np.cumsum(covered)[first])


def _repeated_lines(text: bytes | None) -> int:
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _judged(references: list[Reference]):
    common = np.unique(np.concatenate([r.common for r in references] or [np.zeros(0, np.uint64)]))
    cells = [np.searchsorted(common, r.common) for r in references]
    width = len(common) + 1

    def word_counts(texts: pa.Array) -> np.ndarray:
        """How often each text has each common word; uncommon ones come last."""
        words, first = word_hashes(texts)
        place = np.searchsorted(common, words)
        if len(common):
            place[common[np.minimum(place, len(common) - 1)] != words] = width - 1
        row = np.repeat(np.arange(len(texts)) * width, np.diff(first))
        return np.bincount(row + place, minlength=len(texts) * width).reshape(len(texts), width)

    def closest(texts: pa.Array, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest reference of each text, by the sum of both distances."""
        counts, distances = word_counts(texts), []
        total = counts.sum(axis=1, keepdims=True)
        for reference, own in zip(references, cells, strict=True):
            listed = counts[:, own]
            listed = np.hstack([listed, total - listed.sum(axis=1, keepdims=True)])
            distances.append((jensen_shannon(_shares(listed), reference.word_shares),
                              jensen_shannon(_shares(classes), reference.class_shares)))
        both = np.array(distances)
        nearest = both.sum(axis=1).argmin(axis=0)
        at = np.arange(len(texts))
        return nearest, both[nearest, 0, at], both[nearest, 1, at]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole, "text")):
            texts = batch["text"]
            classes = _class_counts(texts)
            words, first = word_hashes(texts, fold_case=False)
            n_words, repeated = np.diff(first), _repeated_words(words, first)
            in_words = classes[:, _DIGIT:].sum(axis=1)
            failed = (n_words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n_words)
            kept, names, by_word, by_class = ~failed, pa.nulls(len(texts), pa.string()), None, None
            if references:
                # Few texts at a time, so that the table of their words stays small.
                step = max(1, (1 << 22) // width)
                parts = [closest(texts.slice(i, step), classes[i : i + step])
                         for i in range(0, len(texts), step)]
                nearest, by_word, by_class = (np.concatenate(p) for p in zip(*parts, strict=True))
                kept &= by_word <= WORD_LIMIT + WORD_ALLOWANCE / np.sqrt(np.maximum(n_words, 1))
                kept &= by_class <= CLASS_LIMIT + CLASS_ALLOWANCE / np.sqrt(np.maximum(in_words, 1))
                names = pa.array([r.lang for r in references]).take(pa.array(nearest))
            yield pa.record_batch(
                [
                    batch["doc_id"], pa.array(n_words), pa.array(in_words),
                    pa.array(classes[:, _SYMBOL]),
                    pa.array([_repeated_lines(t) for t in texts.cast(pa.binary()).to_pylist()], pa.int64()),
                    pa.array(repeated), pa.array(failed), pa.array(kept), names,
                    *[pa.nulls(len(texts), pa.float64()) if d is None else pa.array(d)
                      for d in (by_word, by_class)],
                ],
                names=[column.split()[0] for column in _JUDGED.split(", ")],
            )

    return judge
