"""Every query that has reference SQL returns what its SQL returns (DuckDB
over the same tables), at the 0.01 scale and on the odd-rows tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tidyspark.jobs import admissions, layoffs, ledger, retail, social
from tidyspark.plans.sql import reference_sql
from tidyspark.streaming import jobs as streaming

MODULES = (admissions, layoffs, ledger, retail, social, streaming)
SQL = reference_sql()


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    actual = [tuple(r) for r in job(name)(spark, folder).collect()]
    assert_same_rows(actual, duckdb_rows(folder, SQL[name]))
