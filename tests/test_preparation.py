"""Tests for indexing, encoding, scaling, sampling, and the underlying ranking operators."""

from datetime import datetime, timedelta
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import functions as F

from outskirts import FeatureSpec
from outskirts.errors import ConfigurationError, InvalidInputError, InvalidModelError
from outskirts.operators import preparation
from outskirts.operators.preparation import fit_encoding, with_features
from outskirts.operators.ranking import compute_exact_quantiles, with_preceding_total
from outskirts.operators.sampling import draw_sample
from outskirts.operators.scoring import assign
from outskirts.operators.sparse import sparse_features
from outskirts.operators.traffic import compute_traffic_features
from outskirts.queries.inputs import Inputs
from outskirts.sources.spark_ml import load_spark_ml
from tests.comparing import assert_same_rows
from tests.toy import make_connection, connections, collect_sorted_tuples

SPEC = FeatureSpec(("x", "constant"), ("c",))


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        [("a", 1, 0.1), ("b", 2, 0.1), ("b", 4, 0.1), ("c", 9, 0.1)],
        ["c", "x", "constant"],
    )


@pytest.fixture
def uncoalesced(configure):
    """Disable AQE partition coalescing so small shuffles keep all their partitions, as large ones do."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def build_spark_ml_stages(input_cols):
    return [
        StringIndexer(inputCol="c", outputCol="c_index"),
        OneHotEncoder(inputCol="c_index", outputCol="c_vec", dropLast=False),
        VectorAssembler(inputCols=input_cols, outputCol="assembled"),
        StandardScaler(inputCol="assembled", outputCol="features"),
    ]


def test_fit_encoding_computes_categories_and_stds(rows):
    encoding = fit_encoding(rows, SPEC)
    assert encoding.slot_names == ["x", "constant", "c=b", "c=a", "c=c"]
    assert encoding.stds == pytest.approx(
        (3.559026, 0, 0.57735, 0.5, 0.5), rel=1e-6, abs=0
    )


def test_constant_feature_scales_to_zero_and_unseen_categories_share_one_index(
    spark, rows
):
    test_df = spark.createDataFrame(
        [("a", 0, 99.0), ("z", 0, 99.0), (None, 0, 99.0)], rows.schema
    )
    assert collect_sorted_tuples(
        with_features(test_df, fit_encoding(rows, SPEC), unseen_slot=True),
        "c_index",
        "features",
    ) == [
        (1, [0, 0, 0, 2, 0, 0]),
        (3, [0] * 6),
        (3, [0] * 6),
    ]


def test_stds_are_zero_for_single_row_or_empty_input(rows):
    assert fit_encoding(rows.filter("x = 1"), SPEC).stds == (0, 0, 0)
    assert fit_encoding(rows.filter("x = 0"), SPEC).stds == (0, 0)


def test_stds_are_numerically_stable_with_large_offset(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = spark.range(200, numPartitions=5).selectExpr(
        "1e9 + id / 8 AS x", "0.1D AS constant", "'a' AS c"
    )
    assert fit_encoding(df, SPEC).stds == pytest.approx(
        (np.std(np.arange(200) / 8, ddof=1), 0, 0), rel=1e-8, abs=0
    )


def test_fit_encoding_rejects_too_many_categories(rows, monkeypatch):
    monkeypatch.setattr(preparation, "MAX_SLOTS", 4)
    with pytest.raises(InvalidInputError, match="sparse_features"):
        fit_encoding(rows, SPEC)


def test_feature_vectors_match_spark_ml(rows):
    expected_df = (
        Pipeline(stages=build_spark_ml_stages(["x", "constant", "c_vec"]))
        .fit(rows)
        .transform(rows)
    )
    np.testing.assert_allclose(
        [
            row.features
            for row in with_features(rows, fit_encoding(rows, SPEC)).collect()
        ],
        [row.features.toArray() for row in expected_df.collect()],
    )


def test_imported_model_matches_spark_ml_predictions(rows, tmp_path):
    pipeline_model = Pipeline(
        stages=[*build_spark_ml_stages(["constant", "c_vec", "x"]), KMeans(k=2, seed=1)]
    ).fit(rows)
    pipeline_model.save(str(tmp_path / "model"))
    centers = pipeline_model.stages[-1].clusterCenters()
    expected = [
        (
            row.x,
            row.prediction,
            np.linalg.norm(row.features.toArray() - centers[row.prediction]),
        )
        for row in pipeline_model.transform(rows).collect()
    ]
    imported_model = load_spark_ml(str(tmp_path / "model"))
    np.testing.assert_allclose(
        collect_sorted_tuples(assign(rows, imported_model), "x", "prediction", "dist"),
        expected,
        atol=1e-12,
    )


def test_load_spark_ml_rejects_unsupported_pipeline_structure(rows, tmp_path):
    Pipeline(stages=build_spark_ml_stages(["x", "c_vec"])[:1]).fit(rows).save(
        str(tmp_path / "model")
    )
    with pytest.raises(InvalidModelError, match="last stages"):
        load_spark_ml(str(tmp_path / "model"))


def test_load_spark_ml_rejects_sql_stage_that_modifies_input(rows, tmp_path):
    sql_stage = SQLTransformer(statement="SELECT upper(c) AS c, x FROM __THIS__")
    Pipeline(
        stages=[sql_stage, *build_spark_ml_stages(["x", "c_vec"]), KMeans(k=2)]
    ).fit(rows).save(str(tmp_path / "model"))
    with pytest.raises(InvalidModelError, match="SQL stage"):
        load_spark_ml(str(tmp_path / "model"))


def test_sparse_features_match_for_salted_and_broadcast_joins(
    spark, odd_dir, uncoalesced
):
    train_df = Inputs(spark, odd_dir).train
    spec = FeatureSpec(("hot", "num_outbound_cmds"), ("service", "host_id"))
    salted_df = sparse_features(train_df, spec, "conn_id", max_broadcast_bytes=0)
    assert_same_rows(salted_df, sparse_features(train_df, spec, "conn_id"))


def test_constant_categorical_column_has_slot_but_no_sparse_entry(rows):
    features_df = sparse_features(
        rows.filter("c = 'b'").withColumn("id", F.col("x")), SPEC, "id"
    )
    assert collect_sorted_tuples(features_df, "id", "slots", "slot_indexes") == [
        (2, 3, [0]),
        (4, 3, [0]),
    ]


def test_running_totals_span_partition_and_batch_boundaries(
    spark, uncoalesced, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    df = spark.range(1000).selectExpr(
        "if(id < 900, 'hot', 'cold') AS side", "id", "id % 7 AS weight"
    )
    totals_df = with_preceding_total(
        df, "side", [F.desc("id")], F.col("weight"), "earlier"
    )
    expected = {}
    for ids in (range(899, -1, -1), range(999, 899, -1)):
        expected.update(zip(ids, accumulate((row_id % 7 for row_id in ids), initial=0)))
    assert dict(collect_sorted_tuples(totals_df, "id", "earlier")) == expected


def test_quantiles_are_exact_with_ties_and_adjacent_doubles(spark):
    rng = Random(1)
    groups = [
        [1 + step * 2.0**-52 for step in range(500)] + [1.0001, 1.001],
        [3.0] * 700
        + [rng.lognormvariate(0, 9) for _ in range(300)]
        + [0.0, 5e-324, 1.7e308, float("inf")],
        [0.0],
    ]
    df = spark.createDataFrame(
        [(g, value) for g, values in enumerate(groups) for value in values],
        "g int, v double",
    )
    permilles = (1, 2, 500, 990, 1000)
    quantiles = compute_exact_quantiles(df, F.col("g"), F.col("v"), permilles)
    assert sorted(map(tuple, quantiles)) == [
        (
            g,
            permille,
            len(values),
            sorted(values)[-(-len(values) * permille // 1000) - 1],
        )
        for g, values in enumerate(groups)
        for permille in permilles
    ]


@pytest.mark.parametrize("key", [None, "id"])
def test_sample_reports_sampled_and_total_row_counts(spark, key):
    sample = draw_sample(spark.range(10_000), 0.3, key=key)
    assert (sample.sampled_rows, sample.total_rows) == (
        sample.rows.distinct().count(),
        10_000,
    )
    assert abs(sample.sampled_rows - 3000) < 230
    assert draw_sample(spark.range(100), 1.0, key=key).rows.count() == 100
    with pytest.raises(ConfigurationError):
        draw_sample(spark.range(100), 1.5)


def test_keyed_sample_depends_on_seed_but_not_on_partitioning(spark):
    def collect_sample(num_partitions, seed):
        return collect_sorted_tuples(
            draw_sample(
                spark.range(500, numPartitions=num_partitions), 0.2, seed, "id"
            ).rows
        )

    assert (
        collect_sample(1, seed=42)
        == collect_sample(7, seed=42)
        != collect_sample(7, seed=43)
    )


def test_lookback_window_includes_both_bounds_and_ignores_session_dst_change(
    spark, configure
):
    configure("spark.sql.session.timeZone", "America/New_York")
    start_time = datetime(2024, 3, 10, 1, 59, 59)
    connections_df = connections(
        spark,
        make_connection(1, started_at=start_time, flag="no_reply"),
        make_connection(
            2, started_at=start_time + timedelta(seconds=2), service="mail"
        ),
        make_connection(
            3,
            started_at=start_time + timedelta(seconds=2, microseconds=1),
            service="mail",
        ),
    )
    actual = collect_sorted_tuples(
        compute_traffic_features(connections_df, [2]),
        "conn_id",
        "count",
        "srv_count",
        "serror_rate",
        "same_srv_rate",
    )
    assert actual == [(1, 1, 1, 1.0, 1.0), (2, 2, 1, 0.5, 0.5), (3, 2, 2, 0.0, 1.0)]
