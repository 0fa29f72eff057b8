"""Hard negatives for contrastive training, from exact inner products.

An anchor's score with a candidate is looked up instead of multiplied out.  For
each group of eight dimensions a table holds the sum of the anchor's components
for every one of the 256 subsets.  A candidate is stored by bit planes: byte ``g`` of
plane ``j`` packs bit ``j`` of its components in group ``g``, and so names one subset.
Adding the sums of a plane's bytes, and doubling the total from plane to plane,
gives the whole integer score.

Anchors and candidates meet in cells of bounded size, each a task's group.  A cell
passes on its best few rows for each anchor only, and those of all cells are ranked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import attach
from tessera.session import shared_dir

GROUP = 8
#: Anchors and candidates in a cell, about.
CELL_ANCHORS, CELL_ROWS = 2048, 4096
#: Candidates that are scored at once, so that sums stay in the processor's cache.
_CHUNK = 256
_SUBSETS = (np.arange(256)[:, None] >> np.arange(GROUP)) & 1

_SCORED = "anchor_id long, other_id long, score long"
_MINED = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 10,
    scale: int = 256,
    least_percent: int = 30,
    most_percent: int = 90,
) -> DataFrame:
    """Pair anchors with positives and with negatives almost as close.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns may serve
    ``is_anchor``.  Components become ``floor(scale * x)``, and a score is the inner
    product of such vectors.  Positives are the ``positives`` best rows with the
    anchor's label, negatives the ``negatives`` best with another one whose score is
    between the given percentages of the positive's.  Ties go by ``vec_id``.

    Rows with a NULL in id, label, vector or any component, and those with a
    component that isn't finite, take no part.  Shorter vectors count as filled up
    with zeros.  A row isn't its own positive, nor is one that repeats its
    ``vec_id``.  Where no row qualifies, or the table is empty, nothing is returned.
    Scores must fit a ``long``.
    """
    shared_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
            F.col("embedding").cast("array<double>").alias("embedding"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        )
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
        .withColumn("whole", F.transform("embedding", lambda x: F.floor(x * scale)))
        .drop("embedding")
        .checkpoint()
    )
    width, largest = rows.agg(
        F.max(F.size("whole")),
        F.max(F.greatest(F.array_max("whole"), -1 - F.array_min("whole"))),
    ).first()
    width = -(-max(width or 0, 1) // GROUP) * GROUP
    planes = max(int(largest or 0), 1).bit_length() + 1
    candidates = rows.select("vec_id", "label", "whole").mapInArrow(
        _packed(width, planes), "vec_id long, label long, planes binary"
    ).checkpoint()
    anchors = rows.where("is_anchor").select("vec_id", "label", "whole").checkpoint()

    found = _cells(anchors, candidates, ["label"], _best_positives(width, planes, positives), _SCORED)
    ranked = _first(found, ["anchor_id"], "score", "other_id", positives)
    chosen = ranked.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("other_id", "score"))).alias("positives")
    )
    judged = anchors.join(chosen, "vec_id").checkpoint()
    kept = _best_negatives(width, planes, negatives, least_percent, most_percent)
    found = _cells(judged, candidates, [], kept, _MINED)
    return _first(
        found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _first(found: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    """The ``count`` best rows of each key, numbered; tasks drop others before the shuffle."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(other))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _cells(
    anchors: DataFrame, candidates: DataFrame, same: list[str], score: Callable, schema: str
) -> DataFrame:
    """Run ``score`` on each pair of a block of anchors and a block of candidates.

    Only blocks equal in the columns ``same`` meet.  Each side is dealt to as many
    blocks as its size asks for, and visits all blocks of the other side.
    """
    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy(*same).agg(F.greatest(F.ceil(F.count(F.lit(1)) / size), F.lit(1)).alias(name))

    plan = blocks(anchors, CELL_ANCHORS, "anchor_blocks")
    others = blocks(candidates, CELL_ROWS, "row_blocks")
    plan = plan.join(others, same) if same else plan.select("*", F.lit(others.first()[0]).alias("row_blocks"))
    counts = None if same else plan.first()

    def dealt(rows: DataFrame, own: str, other: str):
        sized = attach(rows, plan, same) if same else rows.select(
            "*", *[F.lit(counts[c]).alias(c) for c in plan.columns])
        return (
            sized.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own)))
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
            .groupBy(*same, "anchor_blocks", "row_blocks")
        )

    return (
        dealt(anchors, "anchor_blocks", "row_blocks")
        .cogroup(dealt(candidates, "row_blocks", "anchor_blocks"))
        .applyInArrow(score, schema)
        .checkpoint()
    )


def _matrix(whole: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix, filled up with zeros."""
    out = np.zeros((len(whole), width), np.int64)
    for row, values in zip(out, whole, strict=True):
        row[: len(values)] = values.values.to_numpy(zero_copy_only=False)
    return out


def _packed(width: int, planes: int):
    """Stores vectors by bit planes, the sign's plane last."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _matrix(batch["whole"], width)
            bits = (whole[:, None, :] >> np.arange(planes)[:, None]) & 1
            packed = np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")
            yield pa.record_batch(
                [batch["vec_id"], batch["label"], pa.array([p.tobytes() for p in packed], pa.binary())],
                names=["vec_id", "label", "planes"],
            )

    return pack


def inner_products(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Scores of all candidates (rows) with all ``anchors`` (columns).

    ``planes`` has a byte for each candidate, bit plane and group of dimensions.
    """
    count, bits, groups = planes.shape
    # Every sum of a plane, and so every total on the way, is within this bound.
    bound = int(np.abs(anchors).sum(axis=1).max(initial=0)) << bits
    kind = np.int32 if bound < 1 << 31 else np.int64
    sums = np.einsum("sd,agd->gsa", _SUBSETS, anchors.reshape(len(anchors), groups, GROUP)).astype(kind)
    scores = np.empty((count, len(anchors)), kind)
    for start in range(0, count, _CHUNK):
        total = scores[start : start + _CHUNK]
        total[:] = 0
        for plane in reversed(range(bits)):
            np.left_shift(total, 1, out=total)
            for group in range(groups):
                part = sums[group][planes[start : start + _CHUNK, plane, group]]
                # The highest plane of a two's complement number counts as negative.
                (np.subtract if plane == bits - 1 else np.add)(total, part, out=total)
    return scores


def _scored(width: int, bits: int, anchors: pa.Table, rows: pa.Table) -> Iterator[tuple]:
    """Each anchor of a cell with the scores and the rows, which stand by ``vec_id``."""
    rows = rows.sort_by("vec_id")
    packed = np.frombuffer(b"".join(rows["planes"].to_pylist()), np.uint8)
    planes = packed.reshape(rows.num_rows, bits, width // GROUP)
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    for start in range(0, anchors.num_rows, _CHUNK):
        some = anchors.slice(start, _CHUNK)
        scores = inner_products(_matrix(some["whole"].combine_chunks(), width), planes)
        for anchor, column in zip(some.drop_columns(["whole"]).to_pylist(), scores.T, strict=True):
            yield anchor, column.astype(np.int64), ids, labels


def _best_positives(width: int, bits: int, count: int):
    def best(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        for anchor, scores, ids, _ in _scored(width, bits, anchors, rows):
            others = np.flatnonzero(ids != anchor["vec_id"])
            order = others[np.argsort(-scores[others], kind="stable")[:count]]
            found += [(anchor["vec_id"], int(ids[i]), int(scores[i])) for i in order]
        return _table(found, ["anchor_id", "other_id", "score"])

    return best


def _best_negatives(width: int, bits: int, count: int, least: int, most: int):
    def best(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        for anchor, scores, ids, labels in _scored(width, bits, anchors, rows):
            others = np.flatnonzero(labels != anchor["label"])
            order = others[np.argsort(-scores[others], kind="stable")]
            falling = -scores[order]
            for positive in anchor["positives"]:
                score = positive["score"]
                highest, lowest = most * score // 100, -(-least * score // 100)
                first = np.searchsorted(falling, -highest, "left")
                last = np.searchsorted(falling, -lowest, "right")
                found += [
                    (anchor["vec_id"], positive["other_id"], score, int(ids[i]), int(scores[i]))
                    for i in order[first : min(last, first + count)]
                ]
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return best


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns, strict=True)})
