import datetime as dt

import pytest

from tessera.plans.config import load_config, parse_config
from tessera.plans.transform import transform

RUN = dt.datetime(2026, 12, 31, 23, 59, 59)


def test_employee_profile_boundaries(spark):
    # made-up employees for the test
    rows = [("E1", "  ann   LEE ", "ann@x.io", 49999), ("E2", "bo\tli", "bo@x.io\n", 50000),
            ("E3", None, None, 60000), ("E4", "cy", "cy@@x.io", 80000), ("E5", "di", "d@x.io", 0),
            ("E6", "ed", "e@x.io", None)]
    df = spark.createDataFrame(rows, "employee_id string, name string, email string, salary int")
    tc = load_config().profile("employee_profile").transform
    out = {r["employee_id"]: r for r in transform(df, tc, RUN).collect()}
    assert set(out) == {"E1", "E2", "E3", "E4"}  # salary > 0 filter drops E5 and NULL E6
    assert out["E1"]["name"] == "Ann Lee" and out["E2"]["name"] == "Bo Li"
    assert [out[k]["salary_band"] for k in ("E1", "E2", "E3", "E4")] == ["Low", "Medium", "Medium", "High"]
    assert [out[k]["employee_level"] for k in ("E1", "E3", "E4")] == ["Junior", "Junior", "Mid"]
    assert (out["E1"]["email_valid"], out["E2"]["email_valid"], out["E3"]["email_valid"],
            out["E4"]["email_valid"]) == (True, False, None, False)
    assert out["E1"]["etl_batch_id"] == "20261231_235959" and out["E1"]["data_source"] == "S3"
    assert len({r["record_id"] for r in out.values()}) == 4


def test_banding_without_salary_fails_before_any_plan(spark):
    df = spark.createDataFrame([(1, 5.0)], "product_id long, price double")
    tc = load_config().profile("product_profile").transform
    with pytest.raises(ValueError, match="salary"):
        transform(df, tc, RUN)


def test_config_rejects_unknown_steps_and_empty_expectations():
    load = {"from": {"folder": "f", "format": "json"}, "into": {"table": "a.b"}}
    assert parse_config({"loads": {"p": load}}).profile("p").target_table == "a.b"
    for bad in ({"clean": ["everything"]}, {"expect": {"nothing": {"column": "c"}}}):
        with pytest.raises(ValueError):
            parse_config({"loads": {"p": load | bad}})
    with pytest.raises(ValueError):
        parse_config({})
