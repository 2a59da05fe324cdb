"""Detection jobs: score new rows against a saved model and write anomalies and unscorable rows."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from outskirts.model import ClusterModel, Detector
from outskirts.operators.scoring import (
    InvalidRowPolicy,
    assign,
    fit_detector,
    flag_anomalies,
)
from outskirts.operators.validation import require_scorable
from outskirts.session import checkpointed, create_small_dataframe
from outskirts.sources.lines import RecordLayout
from outskirts.sources.models import load_detector, load_model

_NO_CLUSTER = -1

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DetectionResult:
    """Output tables and row counts of a detection run."""

    detector: Detector
    anomalies: DataFrame
    set_aside: DataFrame
    cluster_rows: list[int]
    anomaly_rows: int
    set_aside_rows: int

    def per_cluster(self) -> DataFrame:
        """Return ``test_rows`` and ``anomalies`` per cluster, counting anomalies from the output files."""
        spark = self.anomalies.sparkSession
        row_counts_df = create_small_dataframe(
            spark, enumerate(self.cluster_rows), "prediction int, test_rows long"
        )
        anomaly_counts_df = self.anomalies.groupBy("prediction").agg(
            F.count("*").alias("anomalies")
        )
        return row_counts_df.join(
            F.broadcast(anomaly_counts_df), "prediction", "left"
        ).fillna(0)


def load_or_fit_detector(
    spark: SparkSession,
    model_path: str,
    train_df: DataFrame | None,
    policy: InvalidRowPolicy = "skip",
) -> Detector:
    """Load a model and fit its thresholds on ``train_df``, or use the saved thresholds if ``train_df`` is None."""
    if train_df is None:
        return load_detector(spark, model_path)
    return fit_detector(train_df, load_model(spark, model_path), policy)


def detect(
    df: DataFrame,
    detector: Detector,
    output_path: str,
    policy: InvalidRowPolicy = "skip",
    checkpoint: bool = False,
) -> DetectionResult:
    """Write anomalies to ``output_path/outcome=anomaly`` and unscorable rows to ``output_path/outcome=set_aside``.

    Uses one scan and no shuffle. If ``checkpoint`` is set, all scored rows are first written to the shared
    checkpoint directory.
    """
    scored_df = flag_anomalies(df, detector, policy)
    if checkpoint:
        scored_df = checkpointed(scored_df)
    metrics, k = Observation(), detector.model.k
    output_df = (
        scored_df.observe(
            metrics,
            # The sketch has capacity for every possible value, so its counts are exact.
            F.expr(
                f"approx_top_k(coalesce(prediction, {_NO_CLUSTER}), {k + 1}, {2 * (k + 1)}) AS by_cluster"
            ),
            F.expr("count_if(anomaly = 1) AS anomaly_rows"),
        )
        .filter("anomaly = 1 OR prediction IS NULL")
        .withColumn("outcome", F.expr("if(anomaly = 1, 'anomaly', 'set_aside')"))
    )
    output_df.write.mode("overwrite").partitionBy("outcome").parquet(output_path)
    cluster_counts = Counter(dict(metrics.get["by_cluster"]))
    anomaly_count = metrics.get["anomaly_rows"]
    log.info(
        "%d anomalies found, %d unscorable rows set aside",
        anomaly_count,
        cluster_counts[_NO_CLUSTER],
    )
    saved_df = df.sparkSession.read.schema(output_df.schema).parquet(output_path)
    return DetectionResult(
        detector,
        saved_df.filter("outcome = 'anomaly'").drop("outcome", "status"),
        saved_df.filter("outcome = 'set_aside'").drop(
            "outcome", "prediction", "dist", "threshold", "anomaly"
        ),
        [cluster_counts[cluster] for cluster in range(k)],
        anomaly_count,
        cluster_counts[_NO_CLUSTER],
    )


def detect_files(
    spark: SparkSession,
    train_df: DataFrame | None,
    model_path: str,
    test_paths: str | Sequence[str],
    output_path: str,
    policy: InvalidRowPolicy = "skip",
    checkpoint: bool = False,
    layout: RecordLayout = RecordLayout(),
) -> DetectionResult:
    """Detection entry point: score raw files, with labels dropped, against a model saved in either format."""
    detector = load_or_fit_detector(spark, model_path, train_df, policy)
    return detect(
        layout.read(spark, test_paths).drop("label"),
        detector,
        output_path,
        policy,
        checkpoint,
    )


def assign_strictly(
    df: DataFrame, model: ClusterModel, output_path: str, key: str
) -> DataFrame:
    """Write each row's ``key``, cluster and distance to ``output_path``, and return the validation report.

    Raises ``UnscorableInputError`` before writing anything if any row is invalid.
    """
    report_df = require_scorable(df, model.encoding, key)
    assign(df, model).select(key, "prediction", "dist").write.mode("overwrite").parquet(
        output_path
    )
    return report_df
