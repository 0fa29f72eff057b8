"""Pairs of texts that are equal but for one typing error."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes of both sides that a task compares at once.
BUCKET_HASHES = 1 << 21
#: Hashes that a task gathers before it deals them into buckets.
GATHERED_HASHES = 1 << 22


def _with_one_left_out(text: Column) -> Column:
    """Hashes of ``text`` and of every text that is left without one of its characters."""
    cut = F.transform(
        F.sequence(F.lit(1), F.char_length(text)),
        lambda i: F.xxhash64(F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1))),
    )
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), cut))


def one_edit_pairs(left: DataFrame, right: DataFrame, one: str, other: str) -> DataFrame:
    """All pairs of a text in column ``one`` of ``left`` and one in ``other`` of ``right``
    that are at most one edit apart.

    An edit inserts, removes or replaces one character.  Returns both columns and
    ``edits`` (0 or 1), each pair once; NULL and empty texts are left out.

    Two such texts become equal when the right character is left out of one or of
    both.  They therefore share a hash, and only texts that do are compared, so the
    work grows with the texts and not with their pairs.  The work for one text grows
    with the square of its length.

    Each text has a hash for every character.  They are sent as packed numbers, 12
    bytes each, and the texts themselves only join the pairs that share one.
    """
    def texts(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(name).where(F.col(name) != "").distinct()

    sides = [texts(left, one), texts(right, other)]
    hashes = sum(
        side.agg(F.coalesce(F.sum(F.char_length(name) + 1), F.lit(0))).first()[0]
        for side, name in zip(sides, (one, other), strict=True))
    buckets = 1 + hashes // BUCKET_HASHES

    def dealt(side: DataFrame, name: str):
        cuts = side.select(F.xxhash64(name).alias("id"), _with_one_left_out(F.col(name)).alias("hashes"))
        return cuts.mapInArrow(_deal(buckets), "bucket long, hashes binary, ids binary").groupBy("bucket")

    shared = (
        dealt(sides[0], one).cogroup(dealt(sides[1], other))
        .applyInArrow(_sharing, "__one long, __other long").distinct()
    )
    edits = F.levenshtein(F.col(one), F.col(other), 1)
    return (
        shared.join(sides[0].withColumn("__one", F.xxhash64(one)), "__one")
        .join(sides[1].withColumn("__other", F.xxhash64(other)), "__other")
        .where(edits >= 0)
        .select(one, other, F.when(F.col(one) == F.col(other), 0).otherwise(1).alias("edits"))
    )


def _deal(buckets: int):
    """Deals the hashes of texts, with the texts' ids, into buckets, one row for each."""
    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        lists = rows["hashes"].combine_chunks()
        hashes = np.array(lists.flatten(), np.int64).view(np.uint64)
        ids = np.repeat(np.array(rows["id"], np.int64), np.array(lists.value_lengths()))
        # The upper half chooses the bucket, so the lower one tells hashes apart there.
        bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bucket, low, ids = bucket[order], hashes[order].astype(np.uint32), ids[order]
        edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
        spans = list(zip(edges, edges[1:], strict=False))
        return pa.record_batch({
            "bucket": pa.array(bucket[edges[:-1]]),
            "hashes": pa.array([low[a:b].tobytes() for a, b in spans], pa.binary()),
            "ids": pa.array([ids[a:b].tobytes() for a, b in spans], pa.binary())})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += len(batch["hashes"].flatten())
            if size >= GATHERED_HASHES:
                yield packed(held)
                held, size = [], 0
        if held:
            yield packed(held)

    return deal


def _sharing(left: pa.Table, right: pa.Table) -> pa.Table:
    """Pairs of ids whose texts share a hash of this bucket."""
    def unpacked(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return (np.frombuffer(b"".join(rows["hashes"].to_pylist()), np.uint32),
                np.frombuffer(b"".join(rows["ids"].to_pylist()), np.int64))

    (ours, one), (theirs, other) = unpacked(left), unpacked(right)
    # Both are sorted, as sorted questions are answered far faster.
    order, asked = np.argsort(theirs), np.argsort(ours)
    theirs, other, ours, one = theirs[order], other[order], ours[asked], one[asked]
    first = np.searchsorted(theirs, ours, "left")
    found = np.searchsorted(theirs, ours, "right") - first
    at = np.arange(found.sum()) + np.repeat(first - np.cumsum(found) + found, found)
    return pa.table({"__one": np.repeat(one, found), "__other": other[at]})
