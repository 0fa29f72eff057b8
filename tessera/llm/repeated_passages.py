"""Removal of long passages that earlier documents already hold.

Texts are read as paths through a de Bruijn graph whose edges are k-mers of
words.  To keep the graph small, only anchors are stored: of all k-mers inside a
window of ``WINDOW_WORDS`` words, the one with the least hash.  Equal windows have
equal anchors, and the windows that share an anchor form one compacted path, about
one for every 16 words.

Anchors that two documents hold decide the rest by joins.  Where all of an
anchor's paths are equal, nothing branches and the path is a repeat as a whole.
Where they differ, the first document of each path gives its single windows,
which are compared one by one.  A match needs two independent 64-bit hashes, the
anchor's and the path's or window's, and names its source document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import (
    prefix_sums, signed, slices, span_hashes, word_hashes,
)
from tessera.operators.joins import bounded_side
from tessera.session import fresh_dir

WINDOW_WORDS = 50
ANCHOR_WORDS = 20
_STEP = 1 << 23  # windows whose positions fit the low bits of an anchor's rank
_PATH = "doc_id long, anchor long, path long, start int, windows int"


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from ``docs`` (``doc_id``, ``text``) the words of repeated windows.

    A window of 50 consecutive words is repeated if a document with a smaller
    ``doc_id`` holds the same words in a row; windows are judged on the whole
    input.  Returns a row per document: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_text`` (the other words, joined by one space) and ``removed`` (word
    ranges ``start`` to ``end``, end exclusive).

    NULL counts as an empty text.  A row without ``doc_id`` keeps all its words
    and is no source for others.  Rows that repeat a ``doc_id`` are each judged
    by the ranges found for that ``doc_id``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    folder = fresh_dir(spark, "paths")
    texts.where("doc_id IS NOT NULL").mapInArrow(_paths, _PATH).write.parquet(folder)
    spans = _repeated_spans(texts, spark.read.parquet(folder)).checkpoint()
    ids, _ = bounded_side(spans.select("doc_id"), freeze=False)
    schema = (
        "doc_id long, n_words long, n_removed long, kept_text string,"
        " removed array<struct<start:int,end:int>>"
    )
    whole = texts.join(ids, "doc_id", "left_anti").withColumn(
        "removed", F.lit(None).cast("array<struct<start:int,end:int>>")
    )
    cut = texts.join(ids, "doc_id", "left_semi").join(spans, "doc_id")
    return whole.union(cut.select(whole.columns)).mapInArrow(_kept, schema)


def _repeated_spans(texts: DataFrame, paths: DataFrame) -> DataFrame:
    """Word ranges to remove, as one sorted array per document."""
    shared = (
        paths.groupBy("anchor")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
             F.min("path").alias("one"), F.max("path").alias("other"))
        .where("low < high")
        .select("anchor", (F.col("one") != F.col("other")).alias("branches"))
        .checkpoint()  # read anew, so that the join can split frequent anchors
    )
    shared = paths.join(shared, "anchor").checkpoint()
    first = shared.groupBy("anchor", "path").agg(F.min("doc_id").alias("first_id")).checkpoint()
    known = shared.join(first, ["anchor", "path"])
    end = F.col("start") + F.col("windows") + (WINDOW_WORDS - 1)
    straight = known.where("doc_id > first_id").select("doc_id", "start", end.alias("end"))

    forks = (
        known.where("doc_id = first_id AND branches")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("runs"))
        .checkpoint()
    )
    ids, _ = bounded_side(forks.select("doc_id"), freeze=False)
    windows = (
        texts.join(ids, "doc_id", "left_semi")
        .join(forks, "doc_id")
        .mapInArrow(_windows, "doc_id long, anchor long, window long, start int")
        .checkpoint()
    )
    sources = (
        windows.groupBy("anchor", "window")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id")
    )
    single = (
        windows.join(sources, ["anchor", "window"])
        .where("doc_id > first_id")
        .select("doc_id", "start", (F.col("start") + WINDOW_WORDS).alias("end"))
    )
    return straight.union(single).groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removed")
    )


def _anchors(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window inside a text: its first word, and its anchor's."""
    count = np.diff(first)
    made = np.maximum(count - WINDOW_WORDS + 1, 0)
    edges = np.concatenate([[0], np.cumsum(made)])
    starts = np.arange(edges[-1]) + np.repeat(first[:-1] - edges[:-1], made)
    if not len(starts):
        return starts, starts
    sums, last = prefix_sums(words), len(words) - ANCHOR_WORDS + 1
    ranks = span_hashes(sums, np.arange(last), np.arange(last) + ANCHOR_WORDS)
    low = np.uint64(2 * _STEP - 1)
    anchors = np.empty(len(words) - WINDOW_WORDS + 1, np.int64)
    reach = WINDOW_WORDS - ANCHOR_WORDS + 1
    for begin in range(0, len(anchors), _STEP):
        # Least rank in each window by doubling; ties go to the leftmost k-mer.
        part = ranks[begin : begin + _STEP + reach - 1] & ~low
        part |= np.arange(len(part), dtype=np.uint64)
        width = 1
        while 2 * width <= reach:
            part = np.minimum(part[:-width], part[width:])
            width *= 2
        rest = reach - width
        part = np.minimum(part[: len(part) - rest], part[rest:])
        stop = min(begin + _STEP, len(anchors))
        anchors[begin:stop] = (part[: stop - begin] & low).astype(np.int64) + begin
    return starts, anchors[starts]


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (piece for whole in batches for piece in slices(whole, "text")):
        words, first = word_hashes(batch["text"], fold_case=False)
        starts, anchors = _anchors(words, first)
        text = np.searchsorted(first, starts, "right") - 1
        new = np.ones(len(starts), bool)
        new[1:] = (np.diff(anchors) != 0) | (np.diff(text) != 0)
        at = np.flatnonzero(new)
        windows = np.diff(np.append(at, len(starts)))
        begin, anchor = starts[at], anchors[at]
        sums = prefix_sums(words)
        yield pa.record_batch(
            [
                batch["doc_id"].take(pa.array(text[at])),
                signed(span_hashes(sums, anchor, anchor + ANCHOR_WORDS)),
                signed(span_hashes(sums, begin, begin + windows + WINDOW_WORDS - 1)),
                pa.array((begin - first[text[at]]).astype(np.int32)),
                pa.array(windows.astype(np.int32)),
            ],
            names=["doc_id", "anchor", "path", "start", "windows"],
        )


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (piece for whole in batches for piece in slices(whole, "text")):
        words, first = word_hashes(batch["text"], fold_case=False)
        runs = batch["runs"].flatten()
        start, count, anchor = (np.asarray(runs.field(i)) for i in range(3))
        text = np.asarray(pc.list_parent_indices(batch["runs"]))
        # A repeated doc_id brings the runs of another text; they may not fit.
        fits = start + count + WINDOW_WORDS - 1 <= np.diff(first)[text]
        start, count, anchor, text = start[fits], count[fits], anchor[fits], text[fits]
        edges = np.cumsum(count) - count
        inside = np.arange(count.sum()) - np.repeat(edges, count) + np.repeat(start, count)
        begin = inside + np.repeat(first[text], count)
        yield pa.record_batch(
            [
                batch["doc_id"].take(pa.array(np.repeat(text, count))),
                pa.array(np.repeat(anchor, count)),
                signed(span_hashes(prefix_sums(words), begin, begin + WINDOW_WORDS)),
                pa.array(inside.astype(np.int32)),
            ],
            names=["doc_id", "anchor", "window", "start"],
        )


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (piece for whole in batches for piece in slices(whole, "text")):
        counts, removed, kept, spans = [], [], [], []
        for text, ranges in zip(batch["text"], batch["removed"], strict=True):
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            merged: list[dict] = []
            for span in ranges.as_py() or []:
                end = min(span["end"], len(words))
                if merged and span["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(end, merged[-1]["end"])
                elif span["start"] < end:
                    merged.append({"start": span["start"], "end": end})
            counts.append(len(words))
            removed.append(sum(span["end"] - span["start"] for span in merged))
            for span in reversed(merged):
                del words[span["start"] : span["end"]]
            kept.append(b" ".join(words))
            spans.append(merged)
        shape = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.record_batch(
            [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string()), pa.array(spans, shape)],
            names=["doc_id", "n_words", "n_removed", "kept_text", "removed"],
        )
