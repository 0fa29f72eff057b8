import uuid

import pytest
from pyspark.errors import AnalysisException

from tessera.sources.tables import write_files, write_table


def test_save_modes_leave_an_existing_table_unchanged(spark, tmp_path):
    name = f"modes_{uuid.uuid4().hex[:8]}"
    few, many = spark.range(3), spark.range(50)
    write_table(few, name, "error", path=str(tmp_path / name))
    try:
        with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
            write_table(many, name, "error", path=str(tmp_path / name))
        write_table(many, name, "ignore", path=str(tmp_path / name))
        assert sorted(r.id for r in spark.table(name).collect()) == [0, 1, 2]
        with pytest.raises(ValueError, match="unknown save mode"):
            write_table(many, name, "replace")
        write_table(many, name, "append", path=str(tmp_path / name))
        assert spark.table(name).count() == 53
    finally:
        spark.sql(f"DROP TABLE {name}")


def test_files_have_a_folder_per_value_and_sorted_rows(spark, tmp_path):
    rows = spark.range(2000).selectExpr("id", "id * 7919 % 501 AS customer", "id % 4 AS day")
    write_files(rows.repartition(5), str(tmp_path / "laid"), partition_by=["day"], cluster_by=["customer"])
    folders = sorted(p.name for p in (tmp_path / "laid").iterdir() if p.is_dir())
    assert folders == ["day=0", "day=1", "day=2", "day=3"]
    read = 0
    for file in (tmp_path / "laid").rglob("*.parquet"):
        customers = [r.customer for r in spark.read.parquet(str(file)).coalesce(1).collect()]
        assert customers == sorted(customers)
        read += len(customers)
    assert read == 2000
