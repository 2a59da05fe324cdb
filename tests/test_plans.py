"""Tests for physical plan properties that affect performance at scale but do not show in results on small data."""

import re

import pytest

from outskirts.queries import clusters, detection, features
from outskirts.sources.files import _limit_output_partitions
from outskirts.sources.lines import parse_lines

# The JVM interprets methods above this size instead of JIT-compiling them, which makes them many times slower.
MAX_JIT_METHOD_BYTES = 8000


def capture_explain_output(df, mode, capsys):
    df.toArrow()
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        features.one_hot_encode,
        features.scaled_features,
        features.prepare_test_rows,
        features.wide_sparse_features,
        clusters.cluster_members,
        detection.explain_anomalies,
    ],
)
def test_wide_projections_stay_below_jit_method_size_limit(
    spark, sample_dir, capsys, query
):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        capture_explain_output(query(spark, sample_dir), "codegen", capsys),
    )
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


@pytest.mark.parametrize(
    "query", [detection.model_votes, clusters.approx_clustering_score]
)
def test_all_models_are_scored_in_one_scan(spark, sample_dir, capsys, query):
    plan = capture_explain_output(query(spark, sample_dir), "simple", capsys).partition(
        "Initial Plan"
    )[0]
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1


def test_top_anomalies_uses_partial_window_group_limit(spark, sample_dir, capsys):
    plan = capture_explain_output(
        detection.top_anomalies(spark, sample_dir), "simple", capsys
    )
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_output_partition_limit_preserves_parsing_parallelism(spark):
    parsed_df = parse_lines(
        spark.range(250, numPartitions=250).selectExpr("string(id) AS line")
    )
    plan = (
        _limit_output_partitions(parsed_df, 200)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.search(
        r"Exchange RoundRobinPartitioning\(200\).*from_csv.*splits=250", plan, re.DOTALL
    )
    assert "Coalesce" not in plan
