import json
import uuid

from tessera.plans.config import load_config
from tessera.streaming.ingest import STREAM_COLUMNS, start_employee_ingest

SCHEMA = ("employee_id string, name string, email string, department string, salary int, "
          "hire_date string, landed_at timestamp_ntz, source_file string")


def _drop(folder, name, rows):
    folder.mkdir(parents=True, exist_ok=True)
    with open(folder / name, "w") as fh:
        for r in rows:
            fh.write(json.dumps(r) + "\n")


def _row(i, salary):
    # made-up employee for the test
    return {"employee_id": f"E{i}", "name": f"  emp   no{i} ", "email": f"e{i}@x.io",
            "department": "IT", "salary": salary, "hire_date": "2020-01-01",
            "landed_at": "2025-01-01T00:00:00", "source_file": f"f{i}.json"}


def test_restarts_pick_up_only_new_files(spark, tmp_path):
    tc = load_config().profile("employee_profile").transform
    src, table, ckpt = tmp_path / "in", str(tmp_path / "table"), str(tmp_path / "ckpt")
    name = f"employees_{uuid.uuid4().hex[:8]}"
    _drop(src, "a.json", [_row(1, 50000), _row(2, 0)])
    _drop(src, "b.json", [_row(3, 90000), _row(3, 90000)])

    def run():
        start_employee_ingest(spark, str(src), SCHEMA, name, table, ckpt, tc,
                              max_files_per_trigger=1).awaitTermination()
        return sorted(tuple(r) for r in spark.table(name).select(*STREAM_COLUMNS).collect())

    first = run()
    assert [r[0] for r in first] == ["E1", "E3", "E3"]  # salary 0 is filtered, copies kept
    assert first[0][1] == "Emp No1" and first[0][9] == "Medium" and first[2][11] == "Senior"
    _drop(src, "c.json", [_row(4, 30000)])
    second = run()
    assert [r[0] for r in second] == ["E1", "E3", "E3", "E4"]
    assert run() == second  # nothing new: nothing appended
