"""Jobs over the nested staff directory: structs, arrays and maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cleaning import band, full_match, strict_int
from tessera.functions.maps import merge_defaults, positions_map, without_key
from tessera.operators.analytics import describe_column
from tessera.session import load_table

# Monthly salary grades: below 2000 Low, below 4000 Medium, else High.
GRADE_BOUNDS = (2000, 4000)
GRADE_LABELS = ("Low", "Medium", "High")


def _staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "staff_directory")


def staff_language_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staff member, a language-to-position map, then that map merged
    with the default {'English': 0} (existing entries win) minus 'Tamil'."""
    staff = _staff(spark, tables_dir).where(F.col("languages").isNotNull())
    positions = positions_map("languages")
    return staff.select(
        "staff_id",
        positions.alias("positions"),
        without_key(merge_defaults(positions, {"English": 0}), "Tamil").alias("updated"),
    )


LANGUAGE_MAP_ROWS_SQL = """
WITH e AS (
  SELECT staff_id, lang AS language, max(pos) AS position FROM (
    SELECT staff_id, unnest(languages) AS lang,
           unnest(generate_series(1, len(languages))) AS pos
    FROM staff_directory WHERE languages IS NOT NULL)
  WHERE lang IS NOT NULL GROUP BY staff_id, lang)
SELECT staff_id, row_number() OVER (PARTITION BY staff_id ORDER BY language)::INTEGER AS entry_no,
       language, position::INTEGER AS position
FROM e
"""


def language_map_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staff member's language map as numbered rows in key order."""
    staff = _staff(spark, tables_dir).where(F.col("languages").isNotNull())
    entries = F.array_sort(F.map_entries(positions_map("languages")))
    return staff.select("staff_id", F.posexplode(entries).alias("__i", "__e")).select(
        "staff_id",
        (F.col("__i") + 1).cast("int").alias("entry_no"),
        F.col("__e.key").alias("language"),
        F.col("__e.value").alias("position"),
    )


STAFF_ODD_ID_FILTER_SQL = """
SELECT staff_id, gender FROM staff_directory
WHERE staff_id % 2 = 1 AND lower(trim(gender, ' ')) <> 'm'
"""


def staff_odd_id_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff with an odd id whose trimmed, lower-cased gender is not 'm'."""
    return (
        _staff(spark, tables_dir)
        .where((F.col("staff_id") % 2 == 1) & (F.lower(F.trim("gender")) != "m"))
        .select("staff_id", "gender")
    )


STAFF_SALARY_GRADE_SQL = """
WITH s AS (
  SELECT staff_id, name,
         CASE WHEN regexp_full_match(trim(salary, ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(salary, ' ') AS INTEGER) END AS salary_int
  FROM staff_directory)
SELECT staff_id,
       {'firstname': name.firstname, 'middlename': name.middlename,
        'lastname': name.lastname, 'salary_int': salary_int,
        'grade': CASE WHEN salary_int < 2000 THEN 'Low' WHEN salary_int < 4000 THEN 'Medium'
                      WHEN salary_int IS NOT NULL THEN 'High' END} AS profile
FROM s
"""


def staff_salary_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name parts, salary as an integer and its grade packed into one struct."""
    salary = strict_int("salary")
    return _staff(spark, tables_dir).select(
        "staff_id",
        F.struct(
            F.col("name.firstname").alias("firstname"),
            F.col("name.middlename").alias("middlename"),
            F.col("name.lastname").alias("lastname"),
            salary.alias("salary_int"),
            band(salary, GRADE_BOUNDS, GRADE_LABELS).alias("grade"),
        ).alias("profile"),
    )


STAFF_ADDRESS_FLATTEN_SQL = """
SELECT staff_id, address.city AS city, address.country AS country,
       address.city || ', ' || address.country AS full_address
FROM staff_directory
"""


def staff_address_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and country lifted out of the nested address and joined."""
    city, country = F.col("address.city"), F.col("address.country")
    return _staff(spark, tables_dir).select(
        "staff_id",
        city.alias("city"),
        country.alias("country"),
        F.concat(city, F.lit(", "), country).alias("full_address"),
    )


STAFF_LANGUAGES_ROWS_SQL = """
SELECT staff_id, unnest(languages) AS language FROM staff_directory
"""


def staff_languages_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed language of each staff member."""
    return _staff(spark, tables_dir).select(
        "staff_id", F.explode("languages").alias("language")
    )


STAFF_VALUE_FUNCTIONS_SQL = """
WITH s AS (
  SELECT staff_id, name, gender,
         CASE WHEN regexp_full_match(trim(salary, ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(salary, ' ') AS INTEGER) END AS monthly
  FROM staff_directory)
SELECT staff_id, monthly, monthly::BIGINT * 12 AS yearly, monthly / 2 AS half_monthly,
       staff_id % 2 = 1 AS odd_id,
       coalesce(name.middlename, name.firstname, name.lastname) AS first_known_name,
       gender = 'M' AS is_male
FROM s
"""


def staff_value_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary text cast to numbers, yearly pay, and first present name part."""
    monthly = strict_int("salary")
    return _staff(spark, tables_dir).select(
        "staff_id",
        monthly.alias("monthly"),
        (monthly.cast("long") * 12).alias("yearly"),
        (monthly.cast("double") / 2).alias("half_monthly"),
        (F.col("staff_id") % 2 == 1).alias("odd_id"),
        F.coalesce("name.middlename", "name.firstname", "name.lastname").alias("first_known_name"),
        (F.col("gender") == "M").alias("is_male"),
    )


STAFF_DIRECTORY_DESCRIBE_SQL = """
WITH s AS (SELECT replace(trim(salary, ' '), ',', '')::DOUBLE AS v FROM staff_directory
           WHERE regexp_full_match(trim(salary, ' '), '[0-9]+|[0-9]{1,3}(,[0-9]{3})+'))
SELECT 'count' AS summary, count(v)::DOUBLE AS salary FROM s
UNION ALL SELECT 'mean', avg(v) FROM s
UNION ALL SELECT 'stddev', stddev_samp(v) FROM s
UNION ALL SELECT 'min', min(v) FROM s
UNION ALL SELECT 'max', max(v) FROM s
"""


def staff_directory_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of monthly salary, which the directory holds as text.

    Digits, with or without thousands separators, are numbers; all else is unknown.
    """
    text = F.trim("salary")
    number = F.when(
        full_match(text, "[0-9]+|[0-9]{1,3}(,[0-9]{3})+"),
        F.regexp_replace(text, ",", "").cast("double"),
    )
    staff = load_table(spark, tables_dir, "staff_directory")
    return describe_column(staff.select(number.alias("salary")), "salary")
