"""Secret scans that read every text version once for each rule version.

Texts are addressed by content: all paths and versions with the same text share
one blob.  A ledger records which blob was scanned by which version of which
rule, with the spans found.  A scan covers only the pairs that the ledger lacks,
so a new commit costs its new texts and a changed rule costs one rule.  Findings
are joined back to every path that holds the blob.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import bounded_side
from tessera.session import shared_dir


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has at
    least ``least`` characters.  ``hint`` matches every text with such a match."""

    kind: str
    version: int
    pattern: str
    hint: str
    group: int = 0
    least: int = 1


_ASSIGN = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
    r"([A-Za-z0-9+/_.=-]%s)"
)
BASE_RULES = (
    Rule("assign", 1, _ASSIGN % "+", _ASSIGN % "{8,}", group=2, least=8),
    # A shorter run holds no longer one, so the length can stand in the pattern.
    Rule("access", 1, "AKIA[A-Z0-9]{12,}", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, "[0-9a-f]{32,}", "[0-9a-f]{32}"),
)
_KEY_BLOCK = "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
RULES = (*BASE_RULES, Rule("private_key", 1, _KEY_BLOCK, _KEY_BLOCK))

LEDGER = "blob string, kind string, version int, spans array<struct<start:long,end:long>>"


def blob_of(text: Column) -> Column:
    """Content address of a text; NULL counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_unseen(
    versions: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Scan the texts of ``versions`` (``path``, ``text``) that ``ledger`` lacks.

    Returns new ledger rows (:data:`LEDGER`), one per newly scanned blob and
    rule, also where nothing was found: appended to the ledger they keep the
    pair from being scanned again.  Spans count code points, end exclusive.
    Repeated rows and NULL paths or texts are allowed.
    """
    shared_dir(versions.sparkSession)
    addressed = versions.select("path", "text", blob_of(F.col("text")).alias("blob"))
    known = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"))
                      for r in rules])
    firsts = addressed.groupBy("blob").agg(F.min("path").alias("first"))
    wanted = firsts.select("blob", "first", F.explode(known).alias("r")).select(
        "blob", "first", "r.kind", "r.version"
    )
    if ledger is not None:
        wanted = wanted.join(ledger, ["blob", "kind", "version"], "left_anti")
    wanted = wanted.checkpoint()
    # Stored, so that the join below can split a blob with very many paths.
    todo = wanted.groupBy("blob", "first").agg(F.count(F.lit(1)).alias("rules")).checkpoint()

    # Texts to pass over are mostly few: the further copies of a blob, or in a
    # ledger's first scan none.  Where they are few they are broadcast.
    spare, _ = bounded_side(
        addressed.select("blob", "path")
        .join(todo, "blob", "left")
        .where("rules IS NULL OR path <> first")
        .select("blob", "path")
        .distinct()
    )
    fresh = addressed.join(
        spare, (addressed["blob"] == spare["blob"]) & addressed["path"].eqNullSafe(spare["path"]),
        "left_anti",
    )
    found = _matches(fresh, rules).groupBy("blob", "kind").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    none = F.array().cast("array<struct<start:long,end:long>>")
    return wanted.join(found, ["blob", "kind"], "left").select(
        "blob", "kind", "version", F.coalesce("spans", none).alias("spans")
    )


def findings_by_path(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """All ``path`` rows with their ``findings``, sorted by start, then rule order.

    ``findings`` is an array of ``start``, ``rank``, ``kind`` and ``end``, empty
    for clean texts.
    """
    order = F.array_position(F.array(*[F.lit(r.kind) for r in RULES]), F.col("kind"))
    span = F.struct(
        F.col("span.start").alias("start"), order.alias("rank"), F.col("kind").alias("kind"),
        F.col("span.end").alias("end"),
    )
    dirty, _ = bounded_side(
        ledger.select("blob", "kind", F.explode("spans").alias("span"))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_set(span)).alias("findings"))
    )
    none = F.array().cast(dirty.schema["findings"].dataType)
    return versions.select("path", blob_of(F.col("text")).alias("blob")).join(
        dirty, "blob", "left"
    ).select("path", "blob", F.coalesce("findings", none).alias("findings"))


def _matches(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``blob``, ``kind``, ``start`` and ``end`` of all matches.

    Spark returns matches without their places.  The text between them, from
    ``split``, has the missing lengths: a match starts after all earlier
    matches and gaps.
    """
    text = F.col("text")
    parts = F.array(*[
        F.struct(
            F.lit(r.kind).alias("kind"),
            F.lit(r.least).alias("least"),
            F.when(
                text.rlike(r.hint),
                F.arrays_zip(
                    F.transform(F.split(text, r.pattern, -1), F.length).alias("gap"),
                    F.transform(
                        F.regexp_extract_all(text, F.lit(r.pattern), F.lit(0)), F.length
                    ).alias("hit"),
                    F.transform(
                        F.regexp_extract_all(text, F.lit(r.pattern), F.lit(r.group)), F.length
                    ).alias("value"),
                ),
            ).alias("pieces"),
        )
        for r in rules
    ])
    # Keyed by path too: a blob read from two rows must not add up twice.
    text_row = F.monotonically_increasing_id()
    rows = (
        texts.select("blob", text_row.alias("row"), F.explode(parts).alias("part"))
        .where("part.pieces IS NOT NULL")
        .select("blob", "row", "part.kind", "part.least", F.posexplode("part.pieces"))
        .select("blob", "row", "kind", "least", "pos", F.col("col")[F.lit("gap")].alias("gap"),
                F.col("col")[F.lit("hit")].alias("hit"), F.col("col")[F.lit("value")].alias("value"))
    )
    so_far = Window.partitionBy("row", "blob", "kind").orderBy("pos")
    end = F.sum(F.col("gap") + F.coalesce("hit", F.lit(0))).over(so_far)
    return (
        rows.withColumn("end", end)
        .where("value >= least")
        .select("blob", "kind", (F.col("end") - F.col("hit")).alias("start"), "end")
    )
