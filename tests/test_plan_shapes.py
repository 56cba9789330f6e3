"""Physical plans: no Python evaluation outside the forecast fit, windows
only over aggregated or bounded rows, and filters on stored columns pushed
into the Parquet scan."""

from __future__ import annotations

import os

import pytest

from tidyspark.jobs import admissions, layoffs, ledger, retail, social

JOBS = {
    name: getattr(module, name)
    for module in (admissions, layoffs, ledger, retail, social)
    for name in dir(module)
    if not name.startswith("_") and callable(getattr(module, name)) and getattr(module, name).__module__ == module.__name__
    and not name.startswith(("run_", "write_", "load_time", "load_ledger", "export_", "ledger_replay"))
}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
# Windows allowed without a partition key: over the histogram of group
# counts (rank) and over the k rows of a top-k.
BOUNDED_WINDOWS = {"condition_rank", "top_web_products"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, data_dir, name):
    plan = plan_of(JOBS[name](spark, os.path.join(data_dir, "sf0.001")))
    if name != "store_sales_forecast":
        assert not any(node in plan for node in PYTHON_NODES), plan
    if name not in BOUNDED_WINDOWS:
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "Window [" in line:
                below = "\n".join(lines[i:i + 4])
                assert "SinglePartition" not in below, plan


def test_endpoint_filter_reaches_scan(spark, data_dir):
    plan = plan_of(social.extract_page_posts(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(endpoint), EqualTo(endpoint,page_posts)" in plan
    assert "ReadSchema: struct<endpoint:string,parent_id:string,body:string>" in plan
