"""A Merkle manifest of a dataset, against which single documents can be checked.

Every document is a leaf.  The leaves of a source form a tree in which each run
of ``FANOUT`` consecutive nodes has one parent, and the roots of all sources form
a last tree of the same kind.  A digest is the SHA-256 of the inputs put one after
another, as lowercase hexadecimal text.

A parent keeps a copy of its hash state from before each of its children.  To put
another digest in a child's place, folding resumes the state before that child
with the new digest and the siblings to its right; what stands to the left is
never hashed again.

Trees are cut into pages of ``PAGE`` leaves, so that no task holds a whole source.
The roots of pages are the leaves of the next tier, and a path of siblings leads
from each page to the root.  Documents of a page share that path.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import attach
from tessera.operators.ordering import number_rows
from tessera.session import shared_dir

FANOUT = 3
_PAGE_LEVELS = 7
PAGE = FANOUT**_PAGE_LEVELS

_NODE = "tree long, place long, size long, digest string"
_STEPS = "array<struct<before:string,after:string>>"
_PATH = f"tree long, page long, subroot string, path {_STEPS}"
_PROOF = (
    "doc_id long, leaf string, subroot string, root string, proof_sha256 string,"
    " folded_root string, verified boolean"
)


def record_digest(*values: Column) -> Column:
    """The digest of one record.

    Each value counts as its length in UTF-8 bytes, a colon and its text; NULL
    counts as a hyphen, so it differs from an empty text and from any other.
    """
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[framed(v) for v in values]), 256)


def prove_documents(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``leaves`` and check received documents against it.

    ``leaves`` has ``doc_id``, ``source``, ``leaf`` (the digest in the manifest) and
    ``received`` (that of the copy to check; NULL: the same); other columns are ignored.  Leaves of
    a source stand by ``doc_id`` and sources by name, NULL first in both.  Rows
    that repeat a ``doc_id`` are leaves of their own, ordered by digest.

    Returns a row per leaf: ``doc_id``, ``leaf``, ``subroot`` (of its source),
    ``root``, ``proof_sha256`` (digest of the siblings on the way to the root),
    ``folded_root`` (the root with ``received`` in the leaf's place) and
    ``verified`` (whether the two roots are equal).  An empty table gives no rows.
    """
    shared_dir(leaves.sparkSession)
    numbered = number_rows(
        leaves.select(F.col("doc_id").cast("long"), "source", "leaf",
                      F.coalesce("received", "leaf").alias("received")),
        [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf")],
    )
    sources = number_rows(
        numbered.groupBy("source").agg(
            F.min("position").alias("first"), F.count(F.lit(1)).alias("size")
        ),
        [F.col("first")], "tree",
    ).checkpoint()
    placed = (
        attach(numbered, sources, ["source"])
        .select("tree", (F.col("position") - F.col("first")).alias("place"), "size",
                F.col("leaf").alias("digest"), "doc_id", "received")
        .checkpoint()
    )
    tiers = _tiers(placed)
    subroots = tiers.pop()
    n_sources = sources.count()
    above = _tiers(subroots.select(
        F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"),
        F.lit(n_sources).cast("long").alias("size"), "digest",
    ))
    root = above.pop().select(
        "tree", F.lit(0).cast("long").alias("page"), F.lit(None).cast("string").alias("subroot"),
        F.array().cast(_STEPS).alias("path"),
    )
    for tier in reversed(above):
        root = _paths(tier, root, F.col("digest"))
    # The last tree's leaves are the subroots, each the top of its source's tree.
    paths = root.select(
        (F.col("page") + 1).alias("tree"), F.lit(0).cast("long").alias("page"), "subroot", "path"
    )
    for tier in reversed(tiers[1:]):
        paths = _paths(tier, paths)
    return _by_page(tiers[0]).cogroup(paths.groupBy("tree", "page")).applyInArrow(_prove, _PROOF)


def _by_page(nodes: DataFrame):
    return nodes.withColumn("page", F.expr(f"place div {PAGE}")).groupBy("tree", "page")


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the roots of their pages, the roots of those, up to one per tree."""
    tiers, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while True:
        tiers.append(
            _by_page(tiers[-1].select("tree", "place", "size", "digest"))
            .applyInArrow(_page_root, _NODE)
            .checkpoint()
        )
        largest = -(-largest // PAGE)
        if largest <= 1:
            return tiers


def _paths(tier: DataFrame, above: DataFrame, subroot: Column | None = None) -> DataFrame:
    """The way to the root from each node of ``tier``, given that from its page.

    ``subroot`` is that of the node's source; its page knows it unless given.
    """
    known = F.lit(None).cast("string") if subroot is None else subroot
    return (
        _by_page(tier.select("tree", "place", "size", "digest", known.alias("subroot")))
        .cogroup(above.groupBy("tree", "page"))
        .applyInArrow(_lead, _PATH)
        .checkpoint()
    )


class _Page:
    """All nodes above a page of leaves, and the hash state before each child."""

    def __init__(self, leaves: pa.Table):
        nodes = leaves["digest"].cast(pa.binary()).to_pylist()
        self.levels: list[tuple[list[bytes], list]] = []
        size = leaves["size"][0].as_py()
        while size > 1 and len(self.levels) < _PAGE_LEVELS:
            states, parents = [], []
            for start in range(0, len(nodes), FANOUT):
                state = sha256()
                for child in nodes[start : start + FANOUT]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.levels.append((nodes, states))
            nodes, size = parents, -(-size // FANOUT)
        (self.root,) = nodes

    def fold(self, at: int, digest: bytes) -> bytes:
        """The page's root if the leaf ``at`` had this digest."""
        for nodes, states in self.levels:
            state = states[at].copy()
            state.update(digest)
            state.update(b"".join(nodes[at + 1 : at - at % FANOUT + FANOUT]))
            digest, at = state.hexdigest().encode(), at // FANOUT
        return digest

    def siblings(self, at: int) -> list[tuple[bytes, bytes]]:
        """What stands left and right of the way from the leaf ``at`` to the page's root."""
        steps = []
        for nodes, _ in self.levels:
            first = at - at % FANOUT
            steps.append((b"".join(nodes[first:at]), b"".join(nodes[at + 1 : first + FANOUT])))
            at //= FANOUT
        return steps


def _page_root(key: tuple, leaves: pa.Table) -> pa.Table:
    size = leaves["size"][0].as_py()
    page = _Page(leaves.sort_by("place"))
    return pa.table({
        "tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [-(-size // PAGE)],
        "digest": [page.root.decode()],
    })


def _lead(key: tuple, leaves: pa.Table, above: pa.Table) -> pa.Table:
    """The whole way from each leaf of a page to the root."""
    leaves = leaves.sort_by("place")
    page, (way,) = _Page(leaves), above["path"].to_pylist()
    paths = [
        [{"before": a.decode(), "after": b.decode()} for a, b in page.siblings(at)] + way
        for at in range(leaves.num_rows)
    ]
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return pa.table({
        "tree": leaves["tree"], "page": leaves["place"],
        "subroot": pc.coalesce(leaves["subroot"], above["subroot"][0]),
        "path": pa.array(paths, kind),
    })


def _prove(key: tuple, leaves: pa.Table, above: pa.Table) -> pa.Table:
    """Proof and folded root of each document of a page."""
    leaves = leaves.sort_by("place")
    page, subroot = _Page(leaves), above["subroot"][0].as_py()
    way = [(s["before"].encode(), s["after"].encode()) for s in above["path"][0].as_py()]
    shared = b"".join(before + after for before, after in way)
    resumed = [(sha256(before), after) for before, after in way]

    def to_root(digest: bytes) -> str:
        for state, after in resumed:
            state = state.copy()
            state.update(digest + after)
            digest = state.hexdigest().encode()
        return digest.decode()

    root = to_root(page.root)
    folded = [
        to_root(page.fold(at, digest))
        for at, digest in enumerate(leaves["received"].cast(pa.binary()).to_pylist())
    ]
    proofs = [
        sha256(b"".join(a + b for a, b in page.siblings(at)) + shared).hexdigest()
        for at in range(leaves.num_rows)
    ]
    return pa.table({
        "doc_id": leaves["doc_id"], "leaf": leaves["digest"],
        "subroot": pa.array([subroot] * leaves.num_rows),
        "root": pa.array([root] * leaves.num_rows),
        "proof_sha256": pa.array(proofs), "folded_root": pa.array(folded),
        "verified": pa.array([one == root for one in folded]),
    })
