"""Every job that has a SQL statement must give the same rows as that statement.

The statements run in DuckDB over the same Parquet files, so the check is independent
of Spark's planner. Jobs are discovered by the ``<JOB>_SQL`` naming rule.
"""

from __future__ import annotations

import importlib
import os

import pytest

from oracle import compare

MODULES = ["reports", "customers", "trends", "enrich", "billing", "statements", "forecasts", "anomalies", "store",
           "live"]


def _cases():
    cases = []
    for name in MODULES:
        try:
            module = importlib.import_module(f"ledgerspark.plans.{name}")
        except ModuleNotFoundError:
            continue
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[:-4].lower()
                if callable(getattr(module, job, None)):
                    cases.append(pytest.param(module, job, getattr(module, attr), id=f"{name}.{job}"))
    return cases


@pytest.mark.parametrize("module,job,sql", _cases())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, module, job, sql, scale):
    tables_dir = os.path.join(data_root, scale)
    result = getattr(module, job)(spark, tables_dir)
    ok, message = compare(result, sql, tables_dir)
    assert ok, message
