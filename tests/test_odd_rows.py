"""Every job with a SQL statement, run on the small tables with NULLs,
repeated rows and repeated keys."""

import os

import pytest

from tessera.jobs import crm, events, hr, landing, orders, policies, staff, text, warehouse
from tests.compare import assert_same
from tests.conftest import data_root

MODULES = [hr, crm, orders, policies, events, staff, text, landing, warehouse]


def _cases():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL"):
                fn = getattr(mod, name[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append((fn, getattr(mod, name)))
    return out


CASES = _cases()


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{c[0].__module__}.{c[0].__name__}" for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, job, sql):
    odd = os.path.join(data_root(), "odd")
    assert_same(job(spark, odd), sql, odd)
