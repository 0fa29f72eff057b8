"""Finds benchmark items in documents, also with words changed, added or lost.

An edit destroys as many word triples of an item as a triple has words.  A place
within reach of an item thus still holds a known number of the item's triples,
wherever the edits are.  Places with that many go on to the exact edit distance,
in words, so none is missed.  Where the edits allowed could destroy every triple
of a short item, its word pairs are counted instead.  Items of a few words only count
where they stand unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import SMALL_SLICE_BYTES, prefix_sums, slices, span_hashes, word_hashes
from tessera.session import shared_dir

#: Edits allowed, in percent of an item's words.
EDIT_PERCENT = 25
#: With an edit, shorter items would occur by chance; they must stand word for word.
EDITED_FROM_WORDS = 8
#: Items that one pass over the documents looks for; more take more passes.
ITEMS_PER_PASS = 20_000
#: Shared spans, each with an item that has it, that are looked at together, about.
HITS_AT_ONCE = 1 << 22
_LEAK = "doc_id long, item_id long, start long, edits int, item_words int"


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find items of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Returns a row per document and item found in it: ``doc_id``, ``item_id``,
    ``start`` (first word of the closest place), ``edits`` and ``item_words``.
    Words are compared without the case of A to Z.  Documents without leaks, NULL
    and empty texts give no row, on either side.  Repeated rows count once.
    """
    shared_dir(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(
        "item_id IS NOT NULL AND text IS NOT NULL"
    )
    passes = 1 + items.count() // ITEMS_PER_PASS
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = [
        texts.mapInArrow(
            _finder(items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).toArrow()),
            _LEAK,
        )
        for i in range(passes)
    ]
    closest = F.min(F.struct("edits", "start", "item_words")).alias("c")
    return (
        reduce(DataFrame.union, found)
        .groupBy("doc_id", "item_id")
        .agg(closest)
        .select("doc_id", "item_id", "c.start", "c.edits", "c.item_words")
    )


def edit_distance(item: np.ndarray, text: np.ndarray, *, from_start: bool = False) -> tuple[int, int]:
    """Fewest word edits between ``item`` and any span of ``text``, and the span's end.

    ``from_start`` allows only spans that begin where the text does.
    """
    places = np.arange(len(text) + 1)
    row = places if from_start else np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(np.concatenate([[i], best]) - places) + places
    end = int(np.argmin(row))
    return int(row[end]), end


def _spans(words: np.ndarray, size: int) -> np.ndarray:
    at = np.arange(max(len(words) - size + 1, 0))
    return span_hashes(prefix_sums(words), at, at + size)


class _Spans:
    """Word spans of one size, with the items that have them."""

    def __init__(self, size: int, items: np.ndarray, words: np.ndarray, first: np.ndarray):
        self.size = size
        own = [np.unique(_spans(words[first[i] : first[i + 1]], size)) for i in items]
        spans = np.concatenate(own)
        order = np.argsort(spans, kind="stable")
        self.owners = np.repeat(items, [len(o) for o in own])[order]
        self.known, self.low, self.count = np.unique(
            spans[order], return_index=True, return_counts=True
        )
        self.hinted = np.zeros(1 << 22, bool)
        self.hinted[self.known & np.uint64(len(self.hinted) - 1)] = True

    def hits(self, text: np.ndarray, edges: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Document, item and place of each shared span, some whole documents at a time."""
        hashes = _spans(text, self.size)
        at = np.flatnonzero(self.hinted[hashes & np.uint64(len(self.hinted) - 1)])
        span = np.minimum(np.searchsorted(self.known, hashes[at]), len(self.known) - 1)
        doc = np.searchsorted(edges, at, "right") - 1
        shared = (self.known[span] == hashes[at]) & (at + self.size <= edges[doc + 1])
        at, span, doc = at[shared], span[shared], doc[shared]
        if not len(at):
            return
        count = self.count[span]
        last = np.searchsorted(doc, doc, "right") - 1
        part = np.cumsum(count)[last] // HITS_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(at)]
        for low, high in zip(cuts, cuts[1:], strict=False):
            n = count[low:high]
            entry = np.arange(n.sum()) + np.repeat(self.low[span[low:high]] - np.cumsum(n) + n, n)
            yield np.repeat(doc[low:high], n), self.owners[entry], np.repeat(at[low:high], n)


def _finder(items: pa.Table):
    """Searches batches of documents for a bounded set of items."""
    ids = np.array(items["item_id"], np.int64)
    words, first = word_hashes(items["text"].combine_chunks(), fold_case=True)
    sizes = np.diff(first)
    exact = sizes < EDITED_FROM_WORDS
    edits = np.where(exact, 0, sizes * EDIT_PERCENT // 100)
    reach = sizes + edits
    # Spans that any place within the allowed edits still shares with the item.
    span = np.where(exact, sizes, np.where(sizes - 2 - 3 * edits > 0, 3, 2))
    needed = sizes - span + 1 - span * edits
    tables = [
        _Spans(n, np.flatnonzero((span == n) & (exact == whole)), words, first)
        for n, whole in sorted(set(zip(span.tolist(), exact.tolist(), strict=True))) if n
    ]

    def places(text: np.ndarray, edges: np.ndarray) -> Iterator[np.ndarray]:
        """Documents, items and stretches of text that share enough."""
        for table in tables:
            for doc, item, at in table.hits(text, edges):
                order = np.lexsort((at, doc, item))
                doc, item, at = doc[order], item[order], at[order]
                if exact[item[0]]:
                    # Each place is a match, and the first one is reported.
                    new = np.insert((np.diff(item) != 0) | (np.diff(doc) != 0), 0, True)
                    yield np.stack([doc, item, at // reach[item]])[:, new].T
                    continue
                other = np.arange(len(at)) + needed[item] - 1
                inside = other < len(at)
                other = np.where(inside, other, 0)
                enough = inside & (item[other] == item) & (doc[other] == doc)
                enough &= at[other] - at + table.size <= reach[item]
                # Neighbouring places are checked together, a stretch at a time.
                yield np.unique(np.stack([doc, item, at // reach[item]])[:, enough], axis=1).T

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole, "text", SMALL_SLICE_BYTES)):
            text, edges = word_hashes(batch["text"], fold_case=True)
            rows = []
            for own, item, stretch in (row for found in places(text, edges) for row in found):
                low = max(edges[own], (stretch - 1) * reach[item])
                high = min(edges[own + 1], (stretch + 2) * reach[item])
                wanted = words[first[item] : first[item + 1]]
                distance, end = edit_distance(wanted, text[low:high])
                if distance <= edits[item]:
                    end += low
                    _, length = edit_distance(wanted[::-1], text[low:end][::-1], from_start=True)
                    rows.append((own, ids[item], end - length - edges[own], distance, sizes[item]))
            cells = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.record_batch(
                [batch["doc_id"].take(pa.array(cells[0])), *map(pa.array, cells[1:3]),
                 *(pa.array(c.astype(np.int32)) for c in cells[3:])],
                names=["doc_id", "item_id", "start", "edits", "item_words"],
            )

    return find
