"""Each named query against its oracle SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from chatterlens.plans import archive, feeds, reduced, stores, streams
from chatterlens.plans.oracle import oracle_queries
from tests.conftest import data_dir
from tests.oracle import diff, duck_rows, spark_rows

PLAN_MODULES = [feeds, reduced, stores, archive, streams]
JSON_COLUMNS = ("value", "json")


def plan(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_oracle_sql(spark, name, folder):
    path = data_dir(folder)
    cols, got = spark_rows(plan(name)(spark, path), JSON_COLUMNS)
    want = duck_rows(path, oracle_queries()[name], cols, JSON_COLUMNS)
    assert got == want, diff(got, want)
