"""Tests that each query with a reference SQL statement returns the same rows as that statement run in DuckDB."""

import importlib
import pkgutil

import pytest

import outskirts.queries
from tests.comparing import assert_same_rows, run_sql

QUERY_MODULES = [
    importlib.import_module(module.name)
    for module in pkgutil.iter_modules(outskirts.queries.__path__, "outskirts.queries.")
]
QUERY_SQL_PAIRS = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()),
        statement,
        id=name.removesuffix("_SQL").lower(),
    )
    for module in QUERY_MODULES
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
]
REPORTS_WITH_FIXED_ROWS = {
    "choose_cluster_count",
    "cluster_profiles",
    "cluster_thresholds",
    "daily_detection_export",
    "detection_roc_area",
    "save_with_modes",
    "threshold_factor_curve",
    "training_window_curve",
}


@pytest.mark.parametrize(("query", "statement"), QUERY_SQL_PAIRS)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    result_df = query(spark, data_dir)
    assert_same_rows(result_df, run_sql(statement, data_dir))

    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node_name in plan
        for node_name in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [pair for pair in QUERY_SQL_PAIRS if pair.id in REPORTS_WITH_FIXED_ROWS],
)
def test_report_returns_fixed_rows_for_unscorable_input(
    spark, unscorable_dir, query, statement
):
    expected = run_sql(statement, unscorable_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, unscorable_dir), expected)
