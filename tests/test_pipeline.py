import datetime as dt
import json

import pyarrow.parquet as pq

from tessera.plans.config import load_config
from tessera.plans.pipeline import RunContext, run_profile

SCHEMA = ("employee_id string, name string, email string, department string, salary int, "
          "hire_date string, landed_at timestamp_ntz, source_file string")


def test_employee_profile_layout_and_post_load(spark, tmp_path):
    cfg = load_config()
    profile = cfg.profile("employee_profile")
    landing = tmp_path / "landing" / profile.source_path
    landing.mkdir(parents=True)
    depts = ["Sales", "HR", "IT", None, "Legal"]
    with open(landing / "part-0.json", "w") as fh:
        for i in range(200):
            # made-up employees for the test
            fh.write(json.dumps({
                "employee_id": f"E{i % 180}", "name": f"n{i}", "email": f"e{i}@x.io",
                "department": depts[i % 5], "salary": (i % 9) * 15000, "hire_date": "2020-01-01",
                "landed_at": "2025-06-01T00:00:00", "source_file": "f.json"}) + "\n")
    run_time = dt.datetime(2026, 12, 31, 23, 59, 59)
    ctx = RunContext(spark, str(tmp_path / "landing"), str(tmp_path / "wh"), run_time,
                     {"employee_profile": SCHEMA}, database="pipeline_test")
    result = run_profile(ctx, profile, cfg)

    kept = sum(1 for i in range(200) if (i % 9) * 15000 > 0)
    assert result["rows_loaded"] == kept and result["xml_records"] == kept
    quality = result["post_load"][0]["check_table"]
    assert quality["total_records"] == kept and quality["null_count"] == 0
    table_dir = tmp_path / "wh" / "pipeline_test" / "employees"
    folders = [p for p in table_dir.iterdir() if p.is_dir()]
    assert [p.name.split("=")[0] for p in folders] == ["processed_date"]
    for f in table_dir.glob("*/*.parquet"):
        values = pq.read_table(f, columns=["department"]).column(0).to_pylist()
        keyed = [(v is not None, v or "") for v in values]
        assert keyed == sorted(keyed)
    rules = {r["rule_name"]: r["violations"] for r in result["rules"]}
    assert rules["salary_range"] == sum(1 for i in range(200) if (i % 9) * 15000 > 200000 or 0 < (i % 9) * 15000 < 30000)
