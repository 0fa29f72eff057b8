"""Groups of near-duplicate documents by MinHash with tensored banding.

Documents are compared as sets of word shingles.  Plain banding needs fresh
minhashes for each of its tables.  Here a document has only ``COLLECTIONS``
small collections of minhashes, and every pair of collections keys a table, so
12 collections serve 66 tables: the minhashes needed grow with the square root
of the tables.  Two documents meet if any two of their collections agree.  At a
similarity of 0.75 that fails for fewer than 1 pair in 1,000.

A collection that no other document shares can't be part of a shared key, so
most documents leave before any table is built.  Documents that meet are linked
only after their full shingle sets have been compared.

Text that thousands of documents share puts them all under the same keys.  There
they meet by their rarest shingles instead: two sets can only be similar if they
share one early enough in that order, so no similar pair is passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import SMALL_SLICE_BYTES, mix, shingles, signed, slices, word_hashes
from tessera.operators.graph import components
from tessera.operators.joins import bounded_side, stored
from tessera.session import shared_dir

SHINGLE_WORDS = 5
COLLECTIONS = 12
HASHES_PER_COLLECTION = 2
#: Documents under one key are all compared up to this number.  Beyond it they meet
#: by their rarest shingles.
SMALL_KEY = 32
#: Classes of set sizes for each factor of e.
SIZE_CLASSES = 8
#: Documents that show which shingles are frequent, and how many of these are told
#: apart.  Both change only how many pairs are compared, not which links are found.
ORDER_SAMPLE, ORDER_SHINGLES = 1000, 100_000
#: Sets that can meet at more shingles don't list the earlier ones, as the lists would
#: grow with their square; their pairs may come up more than once.
LISTED_BEFORE = 64

_PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, minhashes array<long>"
_SET = "doc_id long, shingles binary"
_EARLY = "doc_id long, component long, size long, rest long, shingle long, before array<long>"


def near_duplicate_groups(docs: DataFrame, similarity_percent: int = 75) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns a row per document: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest ``doc_id`` that can be reached over links)
    and ``kept`` (whether that is the document itself).  Documents are linked
    if their sets share at least ``similarity_percent`` of their union.

    Texts that are NULL, empty or white space have no shingles and no links.
    Rows without ``doc_id`` are returned with no component and kept.  Rows that
    repeat a ``doc_id`` count as one document for links and each get a row.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile = texts.mapInArrow(_profiles, _PROFILE).checkpoint()
    sets = (
        profile.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    )
    labels = components(_links(texts, profile, sets, similarity_percent))
    grouped = (
        sets.join(labels, sets["first_id"] == labels["node"], "left")
        .select("set_a", "set_b", F.coalesce("component", "first_id").alias("component"))
        .where("component IS NOT NULL")
        .join(sets.select("set_a", "set_b", "copies", "first_id"), ["set_a", "set_b"])
        .where("copies > 1 OR component <> first_id")
        .select("set_a", "set_b", "component")
        .checkpoint()
    )
    component = F.coalesce("component", "doc_id")
    return profile.join(grouped, ["set_a", "set_b"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def _links(
    texts: DataFrame, profile: DataFrame, sets: DataFrame, similarity_percent: int
) -> DataFrame:
    """Verified links (``a`` < ``b``) that connect all documents found similar."""
    tables = _tables(profile, sets)
    # Broadcast if their number is small, so that other texts stay where they are.
    busy, _ = bounded_side(tables.select("doc_id").distinct())
    packed = texts.join(busy, "doc_id", "left_semi").mapInArrow(_packed_sets, _SET).checkpoint()

    def verified(pairs: DataFrame) -> DataFrame:
        first = packed.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
        second = packed.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
        return stored(
            pairs.join(first, "a")
            .join(second, "b")
            .select("a", "b", "of_a", "of_b")
            .mapInArrow(_similar(similarity_percent), "a long, b long")
        )

    # First each document meets the one under its key that shares most with
    # others: near copies of one text mostly lie closest to it.
    heads = tables.groupBy("key").agg(F.max(F.struct("shared", "doc_id", "size")).alias("head"))
    links = verified(
        _alike(tables.join(heads, "key"), "size", "head.size", similarity_percent)
        .select(F.least("doc_id", "head.doc_id").alias("a"),
                F.greatest("doc_id", "head.doc_id").alias("b"))
        .where("a <> b")
        .distinct()
    )
    # Then all documents under a small key that are still apart meet each other.
    left = _apart(tables, components(links)).where(F.col("members") <= SMALL_KEY).alias("l")
    pairs = left.join(left.alias("r"), "key").where(
        "l.doc_id < r.doc_id AND l.component <> r.component"
    )
    links = links.union(verified(
        _alike(pairs, "l.size", "r.size", similarity_percent)
        .select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b"))
        .distinct()
    ))
    crowd = stored(
        _apart(tables, components(links))
        .where(F.col("members") > SMALL_KEY)
        .select("doc_id", "component")
        .distinct()
    )
    return links.union(verified(_rare_meetings(crowd, packed, similarity_percent)))


def _tables(profile: DataFrame, sets: DataFrame) -> DataFrame:
    """Documents by the keys that they share with others, one per distinct set."""
    single = (
        profile.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
        .select("doc_id", "n_shingles", F.posexplode("minhashes").alias("at", "value"))
    )
    common = (
        single.groupBy("at", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    pair_keys = F.expr(
        "flatten(transform(hits, (x, i) -> transform(slice(hits, i + 2, size(hits)),"
        " y -> xxhash64(x.at, x.value, y.at, y.value))))"
    )
    keyed = (
        single.join(common, ["at", "value"])
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("at", "value"))).alias("hits"),
            F.sum("n").alias("shared"),
            F.max("n_shingles").alias("size"),
        )
        .where("size(hits) > 1")
        .select("doc_id", "shared", "size", F.explode(pair_keys).alias("key"))
    ).checkpoint()
    several = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return keyed.join(several, "key").checkpoint()


def _apart(tables: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of keys that still hold several components."""
    placed = tables.join(
        labels.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).withColumn("component", F.coalesce("component", "doc_id"))
    torn = (
        placed.groupBy("key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low <> high")
        .select("key")
    )
    return placed.join(torn, "key", "left_semi")


def _rare_meetings(crowd: DataFrame, packed: DataFrame, similarity_percent: int) -> DataFrame:
    """All pairs of ``crowd`` (``doc_id``, ``component``) that can be similar and are apart.

    Each set is put in order, rarest shingles first.  ``rest`` counts a shingle and
    those after it.  Where two sets have their first common shingle, the smaller
    ``rest`` bounds what they share, so it must reach the overlap that the
    similarity asks of their sizes.  Any order that is the same for all sets finds
    every pair; a sample tells which shingles are frequent, which saves comparisons.
    """
    p = similarity_percent
    step = -(-crowd.count() // ORDER_SAMPLE) or 1
    frequent = (
        crowd.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0)
        .join(packed, "doc_id")
        .mapInArrow(_unpacked, "shingle long")
        .groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .orderBy(F.desc("n"), "shingle")
        .limit(ORDER_SHINGLES)
        .toPandas()
        .sort_values("shingle")
    )
    early = (
        crowd.join(packed, "doc_id")
        .mapInArrow(_early_shingles(p, frequent["shingle"].to_numpy(), frequent["n"].to_numpy()), _EARLY)
        .checkpoint()
    )
    # Most documents with a shingle can be in one component, its main one; they
    # needn't meet each other.
    torn, _ = bounded_side(
        early.groupBy("shingle", "component")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("shingle")
        .agg(F.max(F.struct("n", "component"))["component"].alias("main"),
             F.count(F.lit(1)).alias("kinds"))
        .where("kinds > 1")
        .select("shingle", "main")
    )
    placed = early.join(torn, "shingle").withColumn("in_main", F.col("component") == F.col("main"))

    def size_class(size):
        return F.floor(F.log(size) * SIZE_CLASSES)

    # The smaller set of a pair waits in the class of its size; the larger one
    # visits the classes of all sizes that it can be similar to.
    smaller = placed.where(F.col("rest") * (100 + p) >= F.col("size") * 2 * p).select(
        "shingle", size_class(F.col("size")).alias("class"), "in_main",
        F.struct("doc_id", "component", "size", "rest", "before").alias("l"),
    )
    least = F.greatest(F.floor(F.col("size") * p / 100), F.lit(1))
    most = F.least("size", F.ceil(F.col("rest") * (100 + p) / p) - F.col("size"))
    larger = (
        placed.where(most >= least)
        .select(
            "shingle", "in_main",
            F.struct("doc_id", "component", "size", "rest", "before").alias("r"),
            F.explode(F.sequence(size_class(least), size_class(most))).alias("class"),
        )
        .select("shingle", "class", "r", F.explode(
            F.when(F.col("in_main"), F.array(F.lit(False))).otherwise(
                F.array(F.lit(False), F.lit(True)))).alias("in_main"))
    )
    return (
        smaller.join(larger, ["shingle", "class", "in_main"])
        .where(
            (F.col("l.component") != F.col("r.component"))
            & (F.struct("l.size", "l.doc_id") < F.struct("r.size", "r.doc_id"))
            & (F.least("l.rest", "r.rest") * (100 + p) >= (F.col("l.size") + F.col("r.size")) * p)
            # A pair counts where it first meets.
            & ~F.coalesce(F.arrays_overlap("l.before", "r.before"), F.lit(False))
        )
        .select(F.least("l.doc_id", "r.doc_id").alias("a"),
                F.greatest("l.doc_id", "r.doc_id").alias("b"))
        .distinct()
    )


def _alike(pairs: DataFrame, one: str, other: str, similarity_percent: int) -> DataFrame:
    """Pairs whose set sizes allow the similarity."""
    small, large = F.least(F.col(one), F.col(other)), F.greatest(F.col(one), F.col(other))
    return pairs.where(small * 100 >= large * similarity_percent)


def _distinct(values: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each span, in a row, and the spans' new edges."""
    kept = [np.unique(values[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
    sizes = np.concatenate([[0], np.cumsum([len(k) for k in kept])]).astype(np.int64)
    return (np.concatenate(kept) if kept else values[:0]), sizes


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seeds = mix(np.arange(1, COLLECTIONS * HASHES_PER_COLLECTION + 1, dtype=np.uint64))
    for batch in (piece for whole in batches for piece in slices(whole, "text", SMALL_SLICE_BYTES)):
        sets, edges = _distinct(*shingles(*word_hashes(batch["text"]), SHINGLE_WORDS))
        full = np.flatnonzero(np.diff(edges))
        starts = edges[full]
        sums = np.zeros((2, batch.num_rows), np.uint64)
        least = np.zeros((len(full), COLLECTIONS), np.uint64)
        if len(full):
            sums[0, full] = np.add.reduceat(sets, starts)
            sums[1, full] = np.add.reduceat(mix(sets), starts)
            for i, seed in enumerate(seeds):
                lowest = np.minimum.reduceat((sets ^ seed) * (seed | np.uint64(1)), starts)
                least[:, i % COLLECTIONS] = mix(least[:, i % COLLECTIONS] + lowest)
        lists = np.concatenate([[0], np.cumsum(np.diff(edges) > 0)]) * COLLECTIONS
        yield pa.record_batch(
            [
                batch["doc_id"],
                pa.array(np.diff(edges)),
                signed(sums[0]),
                signed(sums[1]),
                pa.ListArray.from_arrays(pa.array(lists, pa.int32()), signed(least.ravel())),
            ],
            names=["doc_id", "n_shingles", "set_a", "set_b", "minhashes"],
        )


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (piece for whole in batches for piece in slices(whole, "text", SMALL_SLICE_BYTES)):
        sets, edges = _distinct(*shingles(*word_hashes(batch["text"]), SHINGLE_WORDS))
        packed = [sets[a:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)]
        yield pa.record_batch(
            [batch["doc_id"], pa.array(packed, pa.binary())], names=["doc_id", "shingles"]
        )


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of a set."""
    for batch in batches:
        for packed in batch["shingles"]:
            yield pa.record_batch([pa.array(np.frombuffer(packed.as_buffer(), np.int64))], names=["shingle"])


def _early_shingles(similarity_percent: int, frequent: np.ndarray, counts: np.ndarray):
    """The shingles of each set, rarest first, up to the last at which it can meet a similar one."""

    def early(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, component, packed in zip(*batch.select(["doc_id", "component", "shingles"]), strict=True):
                shingles = np.frombuffer(packed.as_buffer(), np.int64)
                place = np.searchsorted(frequent, shingles)
                known = np.append(frequent, 0)[place] == shingles
                often = np.where(known, np.append(counts, 0)[place], 0)
                size = len(shingles)
                kept = size + 1 + -size * similarity_percent // 100
                first = shingles[np.lexsort((shingles, often))[:kept]]
                before = [first[:i] if kept <= LISTED_BEFORE else None for i in range(kept)]
                yield pa.record_batch(
                    [pa.array([doc_id.as_py()] * kept), pa.array([component.as_py()] * kept),
                     pa.array([size] * kept), pa.array(size - np.arange(kept)), pa.array(first),
                     pa.array(before, pa.list_(pa.int64()))],
                    names=["doc_id", "component", "size", "rest", "shingle", "before"],
                )

    return early


def _alike_sets(one: np.ndarray, other: np.ndarray, similarity_percent: int) -> bool:
    """Whether two whole sets share enough of their union."""
    if 100 * min(len(one), len(other)) < similarity_percent * max(len(one), len(other)):
        return False
    common = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * common >= similarity_percent * (len(one) + len(other) - common)


def _similar(similarity_percent: int):
    """Keeps the pairs whose sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [
                _alike_sets(np.frombuffer(one.as_buffer(), np.uint64),
                            np.frombuffer(other.as_buffer(), np.uint64), similarity_percent)
                for one, other in zip(batch["of_a"], batch["of_b"], strict=True)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return compare
