"""Running load profiles: read, transform, export XML, load, post-load steps.

Each profile's transformed rows are frozen once in the shared checkpoint
folder, so the XML export, the table load and the checks after it all see
the same rows, record ids and batch time, and a lost executor cannot make
them disagree.  Profiles run in list order; the first failure stops the run
and earlier profiles' writes stay.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tessera.operators.quality import evaluate_rules, quality_summary
from tessera.plans import reports
from tessera.plans.config import PipelineConfig, Profile, TableSpec
from tessera.plans.maintenance import archive_old_rows
from tessera.plans.transform import transform
from tessera.session import shared_dir
from tessera.sources.files import read_by_format
from tessera.sources.tables import write_table
from tessera.sources.xml import export_xml


def catalog_name(table_name: str) -> str:
    """``DB.SCHEMA.TABLE`` becomes ``schema.table`` in the session catalog."""
    parts = table_name.split(".")
    return ".".join(p.lower() for p in parts[-2:])


@dataclass
class RunContext:
    """Where a run reads and writes, and its one clock reading."""

    spark: SparkSession
    landing_root: str
    warehouse: str
    run_time: dt.datetime
    schemas: Mapping[str, StructType | str] = field(default_factory=dict)
    database: str | None = None
    results: dict[str, dict] = field(default_factory=dict)

    def catalog_table(self, table_name: str) -> str:
        """Catalog name of a configured table; ``database`` overrides the
        configured schema (to keep separate runs apart)."""
        name = catalog_name(table_name)
        if self.database:
            return f"{self.database}.{name.split('.')[-1]}"
        return name

    def table_path(self, table_name: str) -> str:
        """Folder of a configured table under the run's warehouse."""
        return f"{self.warehouse}/{self.catalog_table(table_name).replace('.', '/')}"

    def ensure_database(self, table_name: str) -> None:
        """Create the table's database (in the warehouse) if it is missing."""
        name = self.catalog_table(table_name)
        if "." in name:
            db = name.split(".")[0]
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.warehouse}/{db}'"
            )


# Post-load steps, looked up by name.
def check_table(ctx: RunContext, profile: Profile, spec: TableSpec | None, params) -> dict:
    table = profile.target_table
    key = (spec.primary_key if spec else None) or params.get("key")
    if not key:
        raise ValueError(f"no key column known for {table}")
    loaded = ctx.spark.table(ctx.catalog_table(table))
    critical = [key, "name"] if "name" in loaded.columns else [key]
    row = quality_summary(loaded, key, critical).first()
    return row.asDict()


def salary_reports(ctx: RunContext, profile: Profile, spec, params) -> dict:
    employees = ctx.spark.table(ctx.catalog_table(profile.target_table))
    db = ctx.catalog_table(profile.target_table).split(".")[0]
    summary = reports.department_salary_summary(employees, ctx.run_time)
    bands = reports.salary_band_distribution(employees)
    write_table(summary, f"{db}.dept_salary_summary", "overwrite",
                path=f"{ctx.warehouse}/{db}/dept_salary_summary")
    write_table(bands, f"{db}.salary_band_distribution", "overwrite",
                path=f"{ctx.warehouse}/{db}/salary_band_distribution")
    return {"reports": 2}


def archive_rows(ctx: RunContext, profile: Profile, spec, params) -> dict:
    days = int(params.get("days", 365))
    out = archive_old_rows(
        ctx.spark,
        ctx.catalog_table(profile.target_table),
        f"{ctx.warehouse}/archive/{ctx.catalog_table(profile.target_table)}",
        params.get("date_column", "processed_date"),
        ctx.run_time.date(),
        days,
    ).first()
    return out.asDict()


POST_LOAD_STEPS: dict[str, Callable] = {
    "check_table": check_table,
    "salary_reports": salary_reports,
    "archive_rows": archive_rows,
}


def prepare(ctx: RunContext, profile: Profile) -> DataFrame:
    """Read a profile's landing folder and transform it (nothing is written)."""
    source = f"{ctx.landing_root.rstrip('/')}/{profile.source_path}"
    raw = read_by_format(
        ctx.spark,
        source,
        profile.file_format,
        schema=ctx.schemas.get(profile.name),
        row_tag=profile.xml_layout.record_element if profile.xml_layout else None,
    )
    return transform(raw, profile.transform, ctx.run_time)


def run_profile(ctx: RunContext, profile: Profile, config: PipelineConfig) -> dict:
    """Run one profile end to end; returns what it loaded and checked."""
    shared_dir(ctx.spark)
    for step in profile.post_load:
        if step.name not in POST_LOAD_STEPS:
            raise ValueError(f"unknown post-load step {step.name}")
    staged = prepare(ctx, profile).checkpoint(eager=True)
    spec = config.table_for(profile.target_table)
    result: dict = {"profile": profile.name}
    if profile.rules:
        result["rules"] = [r.asDict() for r in evaluate_rules(staged, profile.rules).collect()]
    if profile.convert_to_xml:
        layout = profile.xml_layout
        if layout is None:
            raise ValueError(f"profile {profile.name} asks for XML without a layout")
        xml_dir = f"{ctx.warehouse}/xml/{profile.name}_{ctx.run_time:%Y%m%d_%H%M%S}"
        result["xml_records"] = export_xml(staged, xml_dir, layout, ctx.run_time)
        result["xml_path"] = xml_dir
    ctx.ensure_database(profile.target_table)
    write_table(
        staged,
        ctx.catalog_table(profile.target_table),
        profile.write_mode,
        path=ctx.table_path(profile.target_table),
        partition_by=spec.partition_columns if spec else (),
        cluster_by=spec.clustering_keys if spec else (),
    )
    result["rows_loaded"] = staged.count()
    result["post_load"] = [
        {step.name: POST_LOAD_STEPS[step.name](ctx, profile, spec, step.parameters)}
        for step in profile.post_load
    ]
    ctx.results[profile.name] = result
    return result


def run_pipeline(ctx: RunContext, config: PipelineConfig) -> list[dict]:
    """Run every profile in order and stop at the first failure.

    Returns one entry per profile attempted, with ``status`` ``ok`` or
    ``failed`` (and the error); profiles after a failure are not attempted.
    """
    outcomes = []
    for profile in config.profiles:
        try:
            res = run_profile(ctx, profile, config)
            outcomes.append({"profile": profile.name, "status": "ok",
                             "rows_loaded": res["rows_loaded"], "error": None})
        except Exception as exc:
            outcomes.append({"profile": profile.name, "status": "failed",
                             "rows_loaded": 0, "error": f"{type(exc).__name__}: {exc}"})
            break
    return outcomes
