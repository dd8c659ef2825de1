"""Every job that states its result in SQL must agree with that SQL, run on DuckDB.

Jobs are found by naming convention: a function ``name`` in a ``rillflow.plans`` module next to a
constant ``NAME_SQL``.  Each runs on the regular tables and on the small table set with nulls,
repeats and duplicate keys.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import rillflow.plans as plans
from tests.helpers import assert_same_bag, duckdb_rows, spark_rows, tables_dir


def _pairs():
    found = []
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"rillflow.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(module, name, None)
                if callable(fn):
                    found.append(pytest.param(fn, getattr(module, attr), id=f"{info.name}.{name}"))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql(spark, job, sql, folder):
    path = tables_dir(folder)
    assert_same_bag(spark_rows(job(spark, path)), duckdb_rows(path, sql), f"{job.__name__}@{folder}")
