"""Jobs over raw landed text lines and dropped text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cleaning import strict_int
from tessera.operators.reshape import unpack_groups
from tessera.sources.files import read_numbered_lines
from tessera.session import load_table

MARKS_PREFIX = "landing/marks/"
PACKED_PREFIX = "landing/packed/"

MARKS_TO_ROWS_SQL = r"""
WITH m AS (
  SELECT file_name, line_no, regexp_extract(value, '^[^|]*\|[^|]*\|(.*)$', 1) AS marks_text
  FROM landing_lines
  WHERE starts_with(file_name, 'landing/marks/') AND line_no > 1
    AND regexp_matches(value, '^[^|]*\|[^|]*\|'))
SELECT file_name, line_no, generate_subscripts(parts, 1)::INTEGER AS position,
       unnest(parts) AS mark
FROM (SELECT file_name, line_no, regexp_split_to_array(marks_text, ', *') AS parts FROM m)
"""


def marks_pieces(lines: DataFrame) -> DataFrame:
    """Split each mark-sheet row's marks (the text after the second '|') on a
    comma and any following spaces into numbered pieces, kept as text."""
    parts = F.split(F.col("value"), r"\|", 3)
    return lines.where(F.size(parts) >= 3).select(
        "file_name",
        "line_no",
        F.posexplode(F.split(F.get(parts, 2), ", *", -1)).alias("__p", "mark"),
    ).select("file_name", "line_no", (F.col("__p") + 1).cast("int").alias("position"), "mark")


def marks_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per mark of each mark-sheet data line."""
    lines = load_table(spark, tables_dir, "landing_lines").where(
        F.col("file_name").startswith(MARKS_PREFIX) & (F.col("line_no") > 1)
    )
    return marks_pieces(lines)


def parse_marks(lines: DataFrame, header: str = "Id|Name|Marks") -> DataFrame:
    """Typed mark-sheet rows from numbered lines of pipe-separated files.

    Each file's first line is its header and must read ``header``; empty lines
    are skipped.  Fields are split on '|' (a missing one is NULL); the marks
    field is split on ',' into physics, chemistry and maths, spaces ignored.
    Text that is not an integer, or a missing mark, gives NULL.
    """
    columns = [c.strip().lower() for c in header.split("|")]
    if columns != ["id", "name", "marks"]:
        raise ValueError(f"unexpected mark-sheet header {header!r}")
    heads = lines.where(F.col("line_no") == 1)
    bad = heads.where(F.col("value") != header).limit(1).collect()
    if bad:
        raise ValueError(f"file {bad[0]['file_name']} has header {bad[0]['value']!r}")
    body = lines.where((F.col("line_no") > 1) & (F.col("value") != ""))
    fields = F.split(F.col("value"), r"\|", -1)
    marks = F.split(F.get(fields, 2), ",", -1)
    return body.select(
        "file_name",
        "line_no",
        strict_int(F.get(fields, 0)).alias("id"),
        F.get(fields, 1).alias("name"),
        strict_int(F.get(marks, 0)).alias("physics"),
        strict_int(F.get(marks, 1)).alias("chemistry"),
        strict_int(F.get(marks, 2)).alias("maths"),
    )


def marks_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Read mark-sheet text files laid out under ``root`` and parse them."""
    return parse_marks(read_numbered_lines(spark, root))


def packed_groups(lines: DataFrame) -> DataFrame:
    """Cut packed score lines of id-code-score groups into one row per group."""
    return unpack_groups(lines, "value", "-", ["id", "code", "score"]).select(
        "file_name", "line_no", "position", "id", "code", "score"
    )


def packed_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Read packed score text files laid out under ``root`` and unpack them."""
    return packed_groups(read_numbered_lines(spark, root))


LATE_LANDING_REPORT_SQL = """
WITH f AS (SELECT DISTINCT source_file, business_date FROM landing_manifest),
r AS (SELECT 'employee' AS feed, e.landed_at::DATE AS landed_date, f.business_date
      FROM employee_feed e JOIN f USING (source_file)
      UNION ALL SELECT 'policy', change_ts::DATE, policy_start_date FROM policy_history)
SELECT feed, landed_date, count(*) AS late_rows FROM r
WHERE landed_date - business_date > 3 GROUP BY feed, landed_date
"""


def late_landing_report(spark: SparkSession, tables_dir: str, days: int = 3) -> DataFrame:
    """Employee and policy rows per landing day that came more than ``days`` days
    after their business date.

    An employee row's business date is its file's in the landing manifest; rows
    whose file has none are not late.  Rows are counted per file and day before
    they meet the manifest, so a large file doesn't weigh on the join.
    """
    files = load_table(spark, tables_dir, "landing_manifest").dropDuplicates(["source_file"])
    employees = (
        load_table(spark, tables_dir, "employee_feed")
        .groupBy("source_file", F.to_date("landed_at").alias("landed_date"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(files, "source_file")
        .select(F.lit("employee").alias("feed"), "landed_date", "business_date", "rows")
    )
    policies = load_table(spark, tables_dir, "policy_history").select(
        F.lit("policy").alias("feed"),
        F.to_date("change_ts").alias("landed_date"),
        F.col("policy_start_date").alias("business_date"),
        F.lit(1).cast("long").alias("rows"),
    )
    return (
        employees.union(policies)
        .where(F.datediff("landed_date", "business_date") > days)
        .groupBy("feed", "landed_date")
        .agg(F.sum("rows").alias("late_rows"))
    )
