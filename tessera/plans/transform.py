"""The profile transform: cleaning steps, derived columns, row condition, audit columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.cleaning import EMAIL_PATTERN, band, batch_stamp, full_match, standardize_name
from tessera.plans.config import TransformConfig

SALARY_BANDS = ((50000, 80000), ("Low", "Medium", "High"))


# The column that a cleaning step works on, where it needs one.
NEEDED = {"names": "name", "emails": "email", "bands": "salary"}


def transform(
    df: DataFrame,
    tc: TransformConfig,
    run_time: dt.datetime,
    *,
    data_source: str = "S3",
    audit: bool = True,
) -> DataFrame:
    """Apply the cleaning steps, then the derived columns in their order and the row
    condition, then (with ``audit``) ``processed_date`` and a unique ``record_id``.

    A step that needs a column the input lacks fails here, before anything
    is written.  The condition comes before ``record_id`` so it still reaches the
    scan.
    """
    missing = [c for step, c in NEEDED.items() if step in tc.clean and c not in df.columns]
    if missing:
        raise ValueError(f"configured steps need missing columns {missing}")
    cleaned = {
        "names": {"name": standardize_name("name")},
        "emails": {"email_valid": full_match("email", EMAIL_PATTERN)},
        "bands": {"salary_band": band("salary", *SALARY_BANDS)},
        "stamp": {"etl_batch_id": batch_stamp(run_time), "data_source": F.lit(data_source)},
    }
    out = df
    for step, columns in cleaned.items():
        if step in tc.clean:
            out = out.withColumns(columns)
    for column, sql in tc.derive:
        out = out.withColumn(column, F.expr(sql))
    if tc.keep:
        out = out.where(F.expr(tc.keep))
    if audit:
        out = out.withColumns(
            {
                "processed_date": F.lit(run_time).cast("timestamp"),
                "record_id": F.monotonically_increasing_id(),
            }
        )
    return out
