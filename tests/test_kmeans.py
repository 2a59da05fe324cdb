"""Tests for k-means fitting on data with known clusters and under simulated Spark failures."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from outskirts import ClusterModel, Encoding, FeatureSpec
from outskirts.errors import InvalidInputError
from outskirts.functions.validity import is_complete
from outskirts.operators import passes, seeding
from outskirts.operators.bisecting import fit_bisecting
from outskirts.operators.blocks import cached_blocks
from outskirts.operators.grouped import fit_group_models, score_by_group
from outskirts.operators.kmeans import fit_kmeans, fit_models, refine_models
from outskirts.operators.preparation import with_features
from outskirts.operators.scoring import anomalies
from outskirts.operators.seeding import FitRequest
from outskirts.queries.inputs import Inputs
from outskirts.schema import CONNECTION_FEATURES
from outskirts.sources.spark_ml import fit_spark_ml
from tests.toy import collect_sorted_tuples

SPEC = FeatureSpec(("x",))
UNSCALED_ENCODING = Encoding.unscaled(SPEC)


def points(spark, expression, count=3000):
    return spark.range(count, numPartitions=8).selectExpr(
        "id", f"double({expression}) AS x"
    )


def fitted(df, k):
    with cached_blocks(df, SPEC) as blocks:
        (fit,) = fit_models(blocks, [FitRequest("fit", UNSCALED_ENCODING, k)])
    return fit


def test_fit_finds_well_separated_clusters_regardless_of_size(spark):
    fit = fitted(
        points(spark, "if(id < 2, 1e6, if(id < 10, 1e4, id % 3 * 100)) + id % 2"), k=5
    )
    assert sorted(fit.model.centers[:, 0]) == pytest.approx(
        [0.5, 100.5, 200.5, 1e4 + 0.5, 1e6 + 0.5], abs=0.01
    )
    assert fit.used_rows == 3000


def test_k_may_equal_but_not_exceed_distinct_vector_count_with_many_duplicates(spark):
    df = points(spark, "if(id < 5, pow(1000, id - 2), 0.1)")
    assert sorted(fitted(df, k=6).totals.rows) == [1, 1, 1, 1, 1, 2995]
    with pytest.raises(InvalidInputError, match="k = 7 exceeds the 6 distinct vectors"):
        fitted(df, k=7)
    with pytest.raises(InvalidInputError, match="k = 7 exceeds the 6 distinct vectors"):
        fit_spark_ml(df, SPEC, k=7, seed=1)


def test_fit_rejects_input_without_complete_rows(spark):
    with pytest.raises(InvalidInputError, match="0 distinct vectors"):
        fit_kmeans(points(spark, "NULL"), SPEC, 2)


def test_fit_is_deterministic_and_unpersists_cached_data(spark):
    spark.catalog.clearCache()
    df = points(spark, "hash(id)")
    assert np.array_equal(fitted(df, 4).model.centers, fitted(df, 4).model.centers)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_model_depends_on_seed_but_not_on_partitioning_or_batch_size(
    spark, larger_dir, configure, monkeypatch
):
    def fit_and_detect(num_partitions, batch_size, seed=1):
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_size))
        fit = fit_kmeans(
            inputs.train.repartition(num_partitions), CONNECTION_FEATURES, 20, seed
        )
        return fit.model.centers, collect_sorted_tuples(
            anomalies(inputs.test, fit.detector), "conn_id"
        )

    inputs = Inputs(spark, larger_dir)
    monkeypatch.setattr(seeding, "MAX_COLLECTED_PARTIALS", 200_000)
    expected_centers, expected_anomalies = fit_and_detect(1, 10_000)
    for layout in ((7, 300), (64, 10_000)):
        actual_centers, actual_anomalies = fit_and_detect(*layout)
        np.testing.assert_allclose(actual_centers, expected_centers, atol=1e-9)
        assert actual_anomalies == expected_anomalies
    assert not np.allclose(fit_and_detect(1, 10_000, seed=2)[0], expected_centers)


def test_initialization_weights_points_by_frequency(spark):
    """Two heavily duplicated points lie close together and get separate centers only because of their weights."""
    with cached_blocks(
        points(spark, "if(id < 6, 1000 + 50 * id, id % 2 * 10)", count=30_000), SPEC
    ) as blocks:
        (initial_model,) = seeding.initialize_models(
            blocks, [FitRequest("start", UNSCALED_ENCODING, 3)]
        )
    assert sorted(initial_model.centers[:, 0]) == pytest.approx([0, 10, 1125])


def test_training_cost_is_at_most_two_percent_above_spark_ml(spark, sample_dir):
    train_df = Inputs(spark, sample_dir).train
    fit = fit_kmeans(train_df, CONNECTION_FEATURES, 20)
    features_df = with_features(
        train_df.filter(is_complete(CONNECTION_FEATURES)), fit.model.encoding
    )
    spark_ml_model = KMeans(k=20, seed=1).fit(
        features_df.select(array_to_vector("features").alias("features"))
    )
    assert fit.totals.cost.sum() <= 1.02 * spark_ml_model.summary.trainingCost


def test_empty_cluster_keeps_its_center(spark):
    with cached_blocks(points(spark, "id % 2"), SPEC) as blocks:
        (fit,) = refine_models(
            blocks, [ClusterModel(UNSCALED_ENCODING, [[3.0], [50.0]])]
        )
    assert (fit.model.centers.tolist(), list(fit.totals.rows), fit.iterations) == (
        [[0.5], [50.0]],
        [3000, 0],
        2,
    )
    assert (fit.score, fit.detector.thresholds) == (0.25, (0.5, 0.0))


def test_empty_cluster_can_be_reused_to_split_highest_cost_cluster(spark):
    with cached_blocks(points(spark, "array(0, 100, 1000)[id % 3]"), SPEC) as blocks:
        (fit,) = refine_models(
            blocks,
            [ClusterModel(UNSCALED_ENCODING, [[50.0], [1000.0], [9000.0]])],
            reuse_idle=True,
        )
    assert (sorted(fit.model.centers[:, 0]), list(fit.totals.rows)) == (
        [0, 100, 1000],
        [1000] * 3,
    )


def test_shuffle_aggregation_matches_driver_aggregation(spark, odd_dir, monkeypatch):
    inputs = Inputs(spark, odd_dir)
    model = inputs.deployed_model()
    with cached_blocks(inputs.train, model.spec) as blocks:
        driver_totals = passes.compute_model_totals(blocks, model)
        monkeypatch.setattr(passes, "MAX_COLLECTED_PARTIALS", 0)
        shuffle_totals = passes.compute_model_totals(blocks, model)
    for name, values in vars(driver_totals).items():
        np.testing.assert_allclose(getattr(shuffle_totals, name), values, rtol=1e-12)


def test_fit_recovers_from_cache_loss_and_task_failures(spark):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().partitionId() == 3
            and TaskContext.get().attemptNumber() == 0
        ):
            raise OSError("this failure is made up for the test")

    df = points(spark, "id % 3 * 100 + id % 5")
    with cached_blocks(df, SPEC) as blocks:
        blocks.frame.unpersist(blocking=True)
        flaky_blocks = replace(
            blocks,
            frame=blocks.frame.mapInArrow(fail_first_attempt, blocks.frame.schema),
        )
        (fit,) = fit_models(flaky_blocks, [FitRequest("fit", UNSCALED_ENCODING, 3)])
    assert np.array_equal(fit.model.centers, fitted(df, 3).model.centers)
    assert fit.used_rows == 3000


def test_bisecting_stops_when_no_leaf_can_be_split(spark):
    with cached_blocks(points(spark, "pow(10, id % 3) + 0.1"), SPEC) as blocks:
        fit = fit_bisecting(blocks, FitRequest("tree", UNSCALED_ENCODING, 8))
    assert sorted(fit.model.centers[:, 0]) == pytest.approx([1.1, 10.1, 100.1])


def test_groups_are_fitted_and_scored_in_batches(spark):
    train_df = points(spark, "id % 3 * 1000 + id % 4", 600).selectExpr(
        "x", "if(id < 3, 'tiny', string(id % 3)) AS site"
    )
    models_df = fit_group_models(
        train_df, "site", ("x",), k=2, min_distinct=4, wave_size=2
    )
    assert collect_sorted_tuples(
        models_df.select("group", F.array_size("centers"))
    ) == [("0", 2), ("1", 2), ("2", 2)]

    test_df = spark.createDataFrame(
        [(1001.0, site) for site in ("0", "1", "2", "tiny", None)], ["x", "site"]
    )
    scored_df = score_by_group(test_df, models_df, "site", ("x",), wave_size=2)
    assert collect_sorted_tuples(scored_df, "site", "anomaly") == [
        ("0", 1),
        ("1", 0),
        ("2", 1),
    ]
    plan = scored_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("ArrowEvalPython") == plan.count("ExistingRDD[x#") == 1
        and "Broadcast" not in plan
    )


def test_models_and_scores_are_empty_when_no_group_meets_min_distinct(spark):
    train_df = points(spark, "id", 10).withColumn("site", F.lit("a"))
    models_df = fit_group_models(train_df, "site", ("x",), k=2, min_distinct=50)
    assert (
        models_df.isEmpty()
        and score_by_group(train_df, models_df, "site", ("x",)).isEmpty()
    )
