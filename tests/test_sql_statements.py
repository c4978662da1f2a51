"""Every job that carries an SQL statement of its result agrees with it, on clean and odd data.

A job ``name`` in a plan module is paired with the constant ``NAME_SQL``
of the same module. The odd tables hold nulls, repeated rows and repeated
keys.
"""

from __future__ import annotations

import importlib

import pytest

from compare import assert_same_rows
from compare import table_dir

MODULES = ("sales", "typing", "guests", "model", "catalog", "reports", "warehouse", "operations", "sales_sums")


def _pairs():
    pairs = []
    for module_name in MODULES:
        try:
            module = importlib.import_module(f"tillsight.plans.{module_name}")
        except ImportError:
            continue
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                job = getattr(module, name, None)
                if callable(job):
                    pairs.append(pytest.param(module, name, id=f"{module_name}.{name}"))
    return pairs


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", _pairs())
def test_job_matches_its_sql(spark, module, name, dataset):
    root = table_dir(dataset)
    job = getattr(module, name)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same_rows(job(spark, root), root, sql)
