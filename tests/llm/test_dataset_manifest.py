"""The manifest against trees built in one piece."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm.dataset_manifest import PAGE, prove_documents, record_digest

FIELDS = ("doc_id", "source", "text")


def digest(*parts: bytes) -> bytes:
    return sha256(b"".join(parts)).hexdigest().encode()


def leaf(*values) -> bytes:
    texts = [None if v is None else str(v).encode() for v in values]
    return digest(*[b"-" if t is None else b"%d:%s" % (len(t), t) for t in texts])


def tree(nodes: list[bytes]) -> list[list[bytes]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        row = levels[-1]
        levels.append([digest(*row[i : i + 3]) for i in range(0, len(row), 3)])
    return levels


def proofs(rows: list[tuple], received: dict) -> dict:
    """Leaf, subroot, root, proof and folded root of each row, by plain rehashing."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources}
    trees = {s: tree([leaf(*r) for r in members[s]]) for s in sources}
    top, found = tree([trees[s][-1][0] for s in sources]), {}
    for k, source in enumerate(sources):
        for i, row in enumerate(members[source]):
            folded, siblings = leaf(*received.get(row[0], row)), []
            for levels, at in ((trees[source], i), (top, k)):
                for nodes in levels[:-1]:
                    run = nodes[at - at % 3 : at - at % 3 + 3]
                    siblings += run[: at % 3] + run[at % 3 + 1 :]
                    run[at % 3] = folded
                    folded, at = digest(*run), at // 3
            values = (trees[source][0][i], trees[source][-1][0], top[-1][0], digest(*siblings), folded)
            found[row[0]] = tuple(v.decode() for v in values)
    return found


@pytest.mark.parametrize("sizes", [[1], [4, 1], [PAGE + 5, 3, 1, 9], [2] * 11])
def test_proofs_match_plain_trees(spark, sizes):
    names = [None, "", "ä", "z", *[f"s{i}" for i in range(10)]]
    rows = [
        (100_000 * k + i, names[k], None if i % 5 == 0 else "a\nb ü" * (i % 4))
        for k, size in enumerate(sizes) for i in range(size)
    ]
    received = {r[0]: (r[0], r[1], "changed") for r in rows if r[0] % 3 == 1}
    # The last column has the name of one that the manifest uses itself.
    frame = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, source string, text string, place long")
    text = F.when(F.col("doc_id") % 3 == 1, "changed").otherwise(F.col("text"))
    got = prove_documents(frame.repartition(3).select(
        "*", record_digest(*map(F.col, FIELDS)).alias("leaf"),
        record_digest(F.col("doc_id"), F.col("source"), text).alias("received"),
    )).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: tuple(r)[1:6] for r in got} == proofs(rows, received)
    assert all(r.verified == (r.doc_id not in received) for r in got)


def test_repeated_ids_null_digests_and_empty_tables(spark):
    kind = "doc_id long, source string, leaf string, received string"
    rows = [(1, "a", "x", None), (1, "a", "x", "x"), (None, "a", "y", "z")]
    got = prove_documents(spark.createDataFrame(rows, kind)).collect()
    assert sorted((r.leaf, r.verified) for r in got) == [("x", True), ("x", True), ("y", False)]
    assert prove_documents(spark.createDataFrame([], kind)).count() == 0
