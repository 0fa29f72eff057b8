"""Exact duplicates against immutable snapshots, screened by fuse filters.

A snapshot is a table of text digests that never changes once written.  A
static binary fuse filter over each of its shards, about 9 bits a digest, tells
of most incoming digests that the snapshot can't hold them; only the others
are joined with the snapshot's exact digests.  Copies within the incoming batch
are grouped before that, so a text with millions of copies is screened once.

Texts count as equal if they are identical without ASCII white space.  Their
digest is the SHA-256 of what is left, which decides every match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import fuse_filter
from tessera.llm.words import SMALL_SLICE_BYTES, slices
from tessera.session import shared_dir

#: Digests that a shard of a snapshot holds on average.
SHARD_DIGESTS = 1 << 19
_WHITE_SPACE = b" \t\n\x0b\x0c\r"


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars`` (code points) and ``digest`` of each whole text."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _digests, "doc_id long, n_chars long, digest binary"
    )


def groups_of(digests: DataFrame) -> DataFrame:
    """One row per digest: its rows and the best of them (longest text, then
    smallest ``doc_id``)."""
    best = F.struct(F.col("n_chars"), (-F.col("doc_id")).alias("id"))
    return digests.groupBy("digest").agg(
        F.count(F.lit(1)).alias("copies"), F.max(best).alias("best")
    )


def snapshot_filters(groups: DataFrame, shards: int) -> DataFrame:
    """A fuse filter for each shard of a snapshot's digests."""

    def build(table: pa.Table) -> pa.Table:
        keys = np.array(table["key"], np.int64).view(np.uint64)
        return pa.table({"shard": table["shard"][:1].cast(pa.int32()),
                         "filter": pa.array([fuse_filter.build(keys)], pa.binary())})

    return _keyed(groups, shards).select("shard", "key").groupBy("shard").applyInArrow(
        build, "shard int, filter binary"
    )


def merge_batch(snapshot: DataFrame, batch: DataFrame, shards: int) -> DataFrame:
    """Groups over ``snapshot`` and ``batch`` together (both from :func:`groups_of`)."""

    def screen(incoming: pa.Table, filters: pa.Table) -> pa.Table:
        known = np.zeros(incoming.num_rows, bool)
        if filters.num_rows:
            keys = np.array(incoming["key"], np.int64).view(np.uint64)
            known = fuse_filter.contains(filters["filter"][0].as_py(), keys)
        return pa.table({"digest": incoming["digest"].filter(pa.array(known))})

    possible = (
        _keyed(batch, shards)
        .select("shard", "key", "digest")
        .groupBy("shard")
        .cogroup(snapshot_filters(snapshot, shards).groupBy("shard"))
        .applyInArrow(screen, "digest binary")
    )
    # The exact comparison: digests that passed the filter against the snapshot's.
    met = snapshot.join(possible, "digest", "left_semi")
    merged = (
        batch.union(met)
        .groupBy("digest")
        .agg(F.sum("copies").alias("copies"), F.max("best").alias("best"))
    )
    return merged.union(snapshot.join(met.select("digest"), "digest", "left_anti"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group all rows of ``docs`` (``doc_id``, ``text``; others are ignored).

    Returns a row per document: ``doc_id``, ``keep_id`` (the row that stays:
    longest text, then smallest ``doc_id``), ``group_size``, ``kept`` and
    ``text_sha256``.  One half of the table, chosen by a hash of ``doc_id``,
    serves as the snapshot that the other half is merged into.

    NULL counts as an empty text.  A row without ``doc_id`` stays only if its
    whole group has none.  Rows that repeat the kept ``doc_id`` are all kept.
    """
    shared_dir(docs.sparkSession)
    digests = text_digests(docs).checkpoint()
    in_snapshot = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    snapshot = groups_of(digests.where(in_snapshot)).checkpoint()
    batch = groups_of(digests.where(~in_snapshot)).checkpoint()
    shards = 1 + snapshot.count() // SHARD_DIGESTS
    repeated = merge_batch(snapshot, batch, shards).where("copies > 1").select(
        "digest", "copies", (-F.col("best.id")).alias("best_id")
    ).checkpoint()
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("best_id"))
    return digests.join(repeated, "digest", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _keyed(groups: DataFrame, shards: int) -> DataFrame:
    key = F.xxhash64("digest")
    return groups.withColumns(
        {"key": key, "shard": F.pmod(F.hash("digest"), F.lit(shards)).cast("int")}
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (piece for whole in batches for piece in slices(whole, "text", SMALL_SLICE_BYTES)):
        texts = pc.fill_null(batch["text"], "")
        packed = [
            hashlib.sha256(text.as_buffer().to_pybytes().translate(None, _WHITE_SPACE)).digest()
            for text in texts
        ]
        yield pa.record_batch(
            [batch["doc_id"], pc.utf8_length(texts).cast(pa.int64()), pa.array(packed, pa.binary())],
            names=["doc_id", "n_chars", "digest"],
        )
