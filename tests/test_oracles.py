"""Each job with a reference statement in SQL returns exactly what DuckDB returns for it."""

import importlib
import os

import pytest

from table_folders import data_root
from oracle import assert_same

PLAN_MODULES = ["behavior", "clicks", "marketing", "sensors", "weblog", "logins", "orders", "customers", "oil",
                "corpus", "reports", "feeds"]


def _cases():
    cases = []
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"tidemark.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and hasattr(mod, name[:-4].lower()):
                cases.append((m, name[:-4].lower()))
    return sorted(cases)


CASES = _cases()


def test_every_plan_module_has_reference_statements():
    assert len(CASES) >= 70


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES)
def test_matches_reference_sql(spark, module, name, folder):
    mod = importlib.import_module(f"tidemark.plans.{module}")
    data_dir = os.path.join(data_root(), folder)
    df = getattr(mod, name)(spark, data_dir)
    assert_same(df, getattr(mod, name.upper() + "_SQL"), data_dir)
