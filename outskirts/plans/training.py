"""Training jobs: fit models, save them, and record each fit in the run history."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from contextlib import closing
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from outskirts.functions.cells import is_blank
from outskirts.functions.columns import quoted
from outskirts.functions.validity import is_complete
from outskirts.model import ClusterModel, Encoding, FeatureSpec
from outskirts.operators.blocks import Blocks, cached_blocks, uncached_blocks
from outskirts.operators.kmeans import (
    FitResult,
    fit_block_encoding,
    fit_kmeans,
    fit_models,
)
from outskirts.operators.passes import compute_model_totals
from outskirts.operators.preparation import fit_encoding
from outskirts.operators.sampling import SAMPLE_SEED, is_sampled
from outskirts.operators.scoring import compute_model_scores
from outskirts.operators.seeding import DEFAULT_SEED, FitRequest
from outskirts.schema import CONNECTION_FEATURES
from outskirts.session import run_concurrently
from outskirts.sources.folders import read_days, list_recent_days
from outskirts.sources.lines import RecordLayout, parse_lines, read_lines
from outskirts.sources.metrics import RunReport, Stopwatch, record_runs, run_history
from outskirts.sources.models import ModelFormat, find_model, load_model, save_model
from outskirts.sources.spark_ml import fit_spark_ml, load_spark_ml

SWEEP_CLUSTER_COUNTS = tuple(range(20, 101, 10))

log = logging.getLogger(__name__)


class SweepResult(NamedTuple):
    fits: list[FitResult]
    sampled_rows: int
    total_rows: int


def get_sweep_path(destination: str, k: int) -> str:
    return f"{destination}/k={k}"


def publish_model(
    spark: SparkSession,
    fit: FitResult,
    path: str,
    clock: Stopwatch,
    model_format: ModelFormat = "json",
    **facts: int,
) -> FitResult:
    """Save a fitted model with its thresholds and score, and return the fit result with the reloaded model."""
    annotated_model = fit.model.with_facts(
        thresholds=fit.detector.thresholds,
        used_rows=fit.used_rows,
        score=fit.score,
        run_ts=clock.began.isoformat(),
        duration_s=clock.seconds,
        **facts,
    )
    save_model(spark, annotated_model, path, model_format)
    log.info(
        "saved %s to %s: %d rows, score %g",
        fit.model.name,
        path,
        fit.used_rows,
        fit.score,
    )
    return FitResult(load_model(spark, path), fit.totals, fit.iterations)


def record_fits(
    spark: SparkSession, published: Iterable[ClusterModel], metrics_path: str | None
) -> None:
    """Append a report for each published model not yet in the run history. No-op if ``metrics_path`` is None."""
    if metrics_path is None:
        return
    reports = [
        RunReport(
            model.name,
            model.technique,
            model.k,
            model.facts["used_rows"],
            model.facts["score"],
            datetime.fromisoformat(model.facts["run_ts"]),
            model.facts["duration_s"],
        )
        for model in published
    ]
    record_runs(spark, reports, metrics_path)


def train(
    rows: DataFrame,
    k: int,
    destination: str,
    spec: FeatureSpec = CONNECTION_FEATURES,
    seed: int = DEFAULT_SEED,
    metrics_path: str | None = None,
) -> FitResult:
    """Fit one model on the complete rows and save it to ``destination``, overwriting any existing model."""
    clock = Stopwatch()
    fit = publish_model(
        rows.sparkSession, fit_kmeans(rows, spec, k, seed), destination, clock
    )
    record_fits(rows.sparkSession, [fit.model], metrics_path)
    return fit


def sweep(
    rows: DataFrame,
    destination: str,
    ks: Sequence[int] = SWEEP_CLUSTER_COUNTS,
    spec: FeatureSpec = CONNECTION_FEATURES,
    model_format: ModelFormat = "json",
    stop_after: int | None = None,
    **facts: int,
) -> list[FitResult]:
    """Fit a model per k and save each to ``destination/k=<k>`` as soon as it and all smaller ks have finished.

    The source is read once, the feature encoding is fitted once, and all fits share their passes over the data.
    A model's duration is therefore measured from the start of the sweep; the model itself does not depend on the
    other ks. Once the model with ``k == stop_after`` is saved, the remaining fits are cancelled. If ``stop_after``
    is not set, Spark ML pipelines are saved concurrently at the end.
    """
    clock = Stopwatch()
    with cached_blocks(rows, spec) as blocks:
        return _sweep_blocks(
            blocks, destination, ks, clock, model_format, stop_after, **facts
        )


def _sweep_blocks(
    data: Blocks,
    destination: str,
    ks: Sequence[int],
    clock: Stopwatch,
    model_format: ModelFormat,
    stop_after: int | None = None,
    **facts: int,
) -> list[FitResult]:
    spark = data.frame.sparkSession
    encoding = fit_block_encoding(data)
    sorted_ks = sorted(set(ks))
    saved_fits = []

    def save_fit(fit: FitResult) -> FitResult:
        return publish_model(
            spark,
            fit,
            get_sweep_path(destination, fit.model.k),
            clock,
            model_format,
            **facts,
        )

    fits = fit_models(data, [FitRequest(f"k{k}", encoding, k) for k in sorted_ks])
    fits_by_k = {}
    if model_format == "spark-ml" and stop_after is None:
        # Saving and loading a pipeline triggers dozens of small jobs; running them serially underutilizes the cluster.
        return run_concurrently(
            spark, save_fit, sorted(fits, key=lambda fit: fit.model.k)
        )
    with closing(fits):
        for k in sorted_ks:
            while k not in fits_by_k:
                fit = next(fits)
                fits_by_k[fit.model.k] = fit
            saved_fits.append(save_fit(fits_by_k[k]))
            if k == stop_after:
                break
    return saved_fits


def sweep_files(
    spark: SparkSession,
    input_paths: str | Sequence[str],
    destination: str,
    fraction: float = 1.0,
    ks: Sequence[int] = SWEEP_CLUSTER_COUNTS,
    metrics_path: str | None = None,
    layout: RecordLayout = RecordLayout(),
    model_format: ModelFormat = "json",
) -> SweepResult:
    """Sample raw files and run the sweep, parsing only the sampled lines. This is the training entry point.

    The sample is counted from the cache, so with a ``fraction`` of 1 the files are read only once.
    """
    clock = Stopwatch()
    sample_filter = is_sampled(fraction)
    if layout.line_breaks:
        source_df = layout.read(spark, input_paths)
        sample_df = source_df.filter(sample_filter)
    else:
        source_df = read_lines(spark, input_paths).filter(~is_blank())
        sample_df = parse_lines(source_df.filter(sample_filter), layout.schema)
    with cached_blocks(sample_df, layout.spec) as blocks:
        sampled_rows = blocks.rows_read()
        total_rows = sampled_rows if fraction == 1 else source_df.count()
        log.info("sampled %d of %d rows", sampled_rows, total_rows)
        fits = _sweep_blocks(blocks, destination, ks, clock, model_format)
    record_fits(spark, [fit.model for fit in fits], metrics_path)
    return SweepResult(fits, sampled_rows, total_rows)


def resume_sweep(
    rows: DataFrame,
    destination: str,
    metrics_path: str,
    ks: Sequence[int] = SWEEP_CLUSTER_COUNTS,
    spec: FeatureSpec = CONNECTION_FEATURES,
    stop_after: int | None = None,
) -> list[ClusterModel]:
    """Resume a sweep: reuse the models at ``destination``, fit the missing ones, and report each model once.

    Each model's ``facts["run"]`` holds the 1-based number of the run that fitted it.
    """
    spark = rows.sparkSession
    models_by_k = {
        k: model
        for k in ks
        if (model := find_model(spark, get_sweep_path(destination, k)))
    }
    missing_ks = [k for k in ks if k not in models_by_k]
    log.info("found models for k = %s; fitting %s", sorted(models_by_k), missing_ks)
    if missing_ks:
        run_number = 1 + max(
            (model.facts.get("run", 1) for model in models_by_k.values()), default=0
        )
        fits = sweep(
            rows, destination, missing_ks, spec, stop_after=stop_after, run=run_number
        )
        models_by_k.update({fit.model.k: fit.model for fit in fits})
    record_fits(spark, models_by_k.values(), metrics_path)
    return [models_by_k[k] for k in sorted(models_by_k)]


def retrain_recent(
    spark: SparkSession,
    base: str,
    base_date: date,
    days: int,
    destination: str,
    k: int,
    metrics_path: str | None = None,
) -> FitResult:
    """Retrain on the recent date partitions before ``base_date``; ``facts["folders"]`` holds the number found."""
    clock = Stopwatch()
    available_days = list_recent_days(spark, base, base_date, days)
    fit = fit_kmeans(
        parse_lines(read_days(spark, base, available_days)), CONNECTION_FEATURES, k
    )
    fit = publish_model(spark, fit, destination, clock, folders=len(available_days))
    record_fits(spark, [fit.model], metrics_path)
    return fit


def train_sampled(
    rows: DataFrame,
    k: int,
    destination: str,
    fraction: float,
    spec: FeatureSpec = CONNECTION_FEATURES,
    key: str | None = None,
) -> FitResult:
    """Fit centers on a sample, but compute categories, standard deviations and thresholds from all complete rows.

    Only the sample is cached; ``facts["sampled_rows"]`` holds its row count.
    """
    clock = Stopwatch()
    encoding = fit_encoding(rows, spec)
    with cached_blocks(
        rows.filter(is_sampled(fraction, SAMPLE_SEED, key)), spec
    ) as sample_blocks:
        (sample_fit,) = fit_models(sample_blocks, [FitRequest(f"k{k}", encoding, k)])
    full_fit = FitResult(
        sample_fit.model,
        compute_model_totals(uncached_blocks(rows, spec), sample_fit.model),
        sample_fit.iterations,
    )
    log.info("sampled %d of %d complete rows", sample_fit.used_rows, full_fit.used_rows)
    return publish_model(
        rows.sparkSession,
        full_fit,
        destination,
        clock,
        sampled_rows=sample_fit.used_rows,
    )


def train_spark_ml(
    rows: DataFrame,
    k: int,
    destination: str,
    spec: FeatureSpec = CONNECTION_FEATURES,
    seed: int = DEFAULT_SEED,
) -> FitResult:
    """Fit a native Spark ML pipeline and save it in Spark ML format, for services that score without this library.

    The result holds the model imported from the saved pipeline, with thresholds computed from the same rows.
    """
    spec.require_in(rows.schema)
    pipeline = fit_spark_ml(
        rows.filter(is_complete(spec)).select(*map(quoted, spec.columns)), spec, k, seed
    )
    pipeline.write().overwrite().save(destination)
    model = load_spark_ml(destination, f"k{k}")
    return FitResult(
        model,
        compute_model_totals(uncached_blocks(rows, spec), model),
        pipeline.stages[-1].summary.numIter,
    )


def compare_techniques(
    rows: DataFrame, k: int, metrics_path: str, spec: FeatureSpec = CONNECTION_FEATURES
) -> list[FitResult]:
    """Fit and record one model per feature encoding: numeric only, one-hot, and one-hot with scaling.

    The fits run sequentially over the same cached data, so each duration covers only its own fit.
    """
    fits, reports = [], []
    with cached_blocks(rows, spec) as blocks:
        scaled_encoding = fit_block_encoding(blocks)
        encodings = {
            "numeric": Encoding.unscaled(FeatureSpec(spec.numeric)),
            "one_hot": Encoding.unscaled(spec, scaled_encoding.categories),
            "one_hot_scaled": scaled_encoding,
        }
        for name, encoding in encodings.items():
            clock = Stopwatch()
            (fit,) = fit_models(blocks, [FitRequest(name, encoding, k, technique=name)])
            fits.append(fit)
            reports.append(
                RunReport(name, name, k, fit.used_rows, fit.score, *clock.reading())
            )
    record_runs(rows.sparkSession, reports, metrics_path)
    return fits


def report_scores(
    rows: DataFrame, models: Sequence[ClusterModel], metrics_path: str
) -> DataFrame:
    """Score existing models in one scan, append a report for each, and return this run's reports."""
    spark, clock = rows.sparkSession, Stopwatch()
    techniques = {model.name: model.technique for model in models}
    reports = [
        RunReport(
            row.model_name,
            techniques[row.model_name],
            row.k,
            row.scored_rows,
            row.score,
            *clock.reading(),
        )
        for row in compute_model_scores(rows, models).collect()
    ]
    record_runs(spark, reports, metrics_path)
    history_df = run_history(spark, metrics_path)
    return history_df.filter(history_df.run_ts == clock.began)
