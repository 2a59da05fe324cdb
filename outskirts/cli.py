"""The command line: ``python -m outskirts <job> ...``."""

from __future__ import annotations

import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from outskirts.errors import (
    ConfigurationError,
    InvalidInputError,
    InvalidModelError,
    ModelNotFoundError,
)
from outskirts.operators.inspection import cluster_sizes
from outskirts.operators.scoring import INVALID_ROW_POLICIES
from outskirts.plans import training
from outskirts.plans.configured import JobConfig, train_and_detect
from outskirts.plans.daily_export import DailyExport
from outskirts.plans.detection import detect, detect_files, load_or_fit_detector
from outskirts.plans.ingest import compact_days, validate_lines
from outskirts.plans.threshold_table import ThresholdTable
from outskirts.session import build_session
from outskirts.sources.files import MAX_FILES, load, save
from outskirts.sources.folders import load_recent
from outskirts.sources.lines import RecordLayout, parse_schema, read_lines
from outskirts.sources.models import MODEL_FORMATS, load_model, save_model
from outskirts.sources.spark_ml import load_spark_ml
from outskirts.streaming.alerts import Alerts, VerdictLog
from outskirts.streaming.base import connection_stream, line_stream
from outskirts.streaming.bursts import Bursts
from outskirts.streaming.centers import MovingCenters
from outskirts.streaming.counters import HourlyCounts, RunningThresholds
from outskirts.streaming.ingest import StreamingIngest
from outskirts.streaming.retraining import SelfRetraining

_ALERT_STREAMS = {
    "alerts": Alerts,
    "verdicts": VerdictLog,
    "hourly": HourlyCounts,
    "bursts": Bursts,
}
_STREAM_KINDS = (*_ALERT_STREAMS, "ingest", "thresholds", "centers", "retraining")

log = logging.getLogger("outskirts")


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one job. Returns 0, or 1 if the job refused its settings, its input or its model."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.job(spark or build_session(), options)
    except (
        ConfigurationError,
        InvalidInputError,
        InvalidModelError,
        ModelNotFoundError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _train(spark: SparkSession, options: Namespace) -> None:
    """Fit and save a model for each cluster count from raw files."""
    sweep = (
        options.input,
        options.destination,
        options.fraction,
        options.k,
        options.metrics,
    )
    training.sweep_files(
        spark, *sweep, _build_record_layout(options), options.model_format
    )


def _resume(spark: SparkSession, options: Namespace) -> None:
    """Finish a sweep that has stopped: keep the saved models and fit only the missing ones."""
    training.resume_sweep(
        _load_training_data(spark, options),
        options.destination,
        options.metrics,
        options.k,
    )


def _retrain(spark: SparkSession, options: Namespace) -> None:
    """Replace a stored model with one fitted on the most recent dated folders."""
    window = (options.base, options.base_date, options.days)
    training.retrain_recent(
        spark, *window, options.destination, options.k, options.metrics
    )


def _detect(spark: SparkSession, options: Namespace) -> None:
    """Write the anomalies of raw files. The model may be one of this library or a saved Spark ML pipeline."""
    layout = _build_record_layout(options)
    train = _load_training_data(spark, options, layout)
    detect_files(
        spark,
        train,
        options.model,
        options.input,
        options.output,
        options.policy,
        options.checkpoint,
        layout,
    )


def _detect_recent(spark: SparkSession, options: Namespace) -> None:
    """Write the anomalies of the most recent dated folders, with saved thresholds or those of the days before."""
    test = load_recent(
        spark, options.base, options.base_date, options.days, options.format
    )
    train = None
    if options.train_days:
        first_test_day = options.base_date - timedelta(options.days)
        train = load_recent(
            spark, options.base, first_test_day, options.train_days, options.format
        )
    detect(test, load_or_fit_detector(spark, options.model, train), options.output)


def _score(spark: SparkSession, options: Namespace) -> None:
    """Score saved models on training data and append the scores to the run history."""
    models = [load_model(spark, path) for path in options.model]
    training.report_scores(
        _load_training_data(spark, options), models, options.metrics
    ).show(len(models), truncate=False)


def _export_daily(spark: SparkSession, options: Namespace) -> None:
    """Export the anomalies of every dated folder that is not finished yet."""
    detector = load_or_fit_detector(
        spark, options.model, _load_training_data(spark, options)
    )
    DailyExport(spark, options.base, options.output, options.quarantine).run(
        detector, options.redo
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Save the most recent dated folders as one Parquet table."""
    compact_days(
        spark,
        options.base,
        options.base_date,
        options.days,
        options.output,
        options.max_files,
    )


def _screen(spark: SparkSession, options: Namespace) -> None:
    """Split raw files into a table of complete records and a quarantine that gives each refused line a reason."""
    validate_lines(read_lines(spark, options.input), options.output)


def _merge_thresholds(spark: SparkSession, options: Namespace) -> None:
    """Raise the thresholds in a stored table by whole days of cleared connections. --train starts the table."""
    table = ThresholdTable(spark, options.table)
    model = load_model(spark, options.model)
    if options.train:
        table.start(_load_training_data(spark, options), model)
    log.info(
        "merged %d new days", len(table.merge(load(spark, options.cleared), model))
    )


def _configured(spark: SparkSession, options: Namespace) -> None:
    """Train and detect on tables or raw files of any schema, as a TOML file describes them."""
    config = JobConfig.from_toml(options.config.read_text())
    train_and_detect(
        *(
            config.read(spark, path, options.format)
            for path in (options.train, options.test)
        ),
        config,
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the files that land in an inbox."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    _build_streaming_job(spark, options).trigger(**trigger).start().awaitTermination()


def _build_streaming_job(spark: SparkSession, options: Namespace) -> DataStreamWriter:
    kind, output = options.kind, options.output
    if kind == "ingest":
        return StreamingIngest(spark, output).job(
            line_stream(spark, options.inbox, options.max_files)
        )
    if options.model is None:
        raise ConfigurationError(f"the {kind} stream needs --model")
    connections = connection_stream(spark, options.inbox, options.max_files)
    train = _load_training_data(spark, options)
    if kind in _ALERT_STREAMS:
        return _ALERT_STREAMS[kind](spark, output).job(
            connections, load_or_fit_detector(spark, options.model, train)
        )
    if kind == "thresholds":
        return RunningThresholds(spark, output, load_model(spark, options.model)).job(
            connections
        )
    if train is None:
        raise ConfigurationError(f"the {kind} stream needs --train")
    if kind == "centers":
        centers = MovingCenters(spark, output)
        model = load_model(spark, options.model)
        centers.start_from(model, cluster_sizes(train, model))
        return centers.job(connections)
    scorer = SelfRetraining(spark, output)
    scorer.start_from(load_or_fit_detector(spark, options.model, train))
    return scorer.job(connections, history=train)


def _train_spark_ml(spark: SparkSession, options: Namespace) -> None:
    """Fit the preparation and K-means with Spark ML's own stages, and save them in Spark ML's format."""
    training.train_spark_ml(
        _load_training_data(spark, options), options.k, options.destination
    )


def _import_model(spark: SparkSession, options: Namespace) -> None:
    """Convert a K-means model that Spark ML has saved together with its feature stages."""
    save_model(spark, load_spark_ml(options.source), options.destination)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made report, such as detection.top_anomalies, on a folder of tables."""
    try:
        query = pkgutil.resolve_name(f"outskirts.queries.{options.name}")
    except (AttributeError, ValueError) as error:
        raise ConfigurationError(f"there is no query {options.name}") from error
    result = query(spark, options.data)
    if options.output:
        save(result, options.output, max_files=None)
    else:
        result.show()


def _build_record_layout(options: Namespace) -> RecordLayout:
    if options.schema is None:
        return RecordLayout(
            not_features=("label", *options.not_features),
            line_breaks=options.line_breaks,
        )
    return RecordLayout(
        parse_schema(options.schema), tuple(options.not_features), options.line_breaks
    )


def _load_training_data(
    spark: SparkSession, options: Namespace, layout: RecordLayout = RecordLayout()
) -> DataFrame | None:
    if not options.train:
        return None
    if options.train_format == "csv":
        return layout.read(spark, options.train)
    return load(spark, options.train, options.train_format)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "outskirts", description="K-means anomaly detection on Spark."
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(
        job: Callable[[SparkSession, Namespace], None], **paths: str
    ) -> ArgumentParser:
        command = jobs.add_parser(
            job.__name__.strip("_").replace("_", "-"),
            help=job.__doc__,
            description=job.__doc__,
        )
        command.set_defaults(job=job)
        for name, meaning in paths.items():
            command.add_argument(f"--{name}", required=True, help=meaning)
        return command

    dated = "folder that holds YYYY/MM/DD folders of raw files"

    command = add(_train, destination="folder that receives a k=<k> folder per model")
    _add_input_args(command)
    _add_layout_args(command)
    command.add_argument(
        "--model-format",
        choices=MODEL_FORMATS,
        default="json",
        help="how the models are saved",
    )
    command.add_argument(
        "--fraction", type=float, default=1.0, help="share of the lines to train on"
    )
    command.add_argument(
        "--k",
        type=int,
        nargs="+",
        default=training.SWEEP_CLUSTER_COUNTS,
        help="cluster counts",
    )
    command.add_argument("--metrics", help="run history to append to")

    command = add(
        _resume, destination="folder of the sweep", metrics="run history to append to"
    )
    command.add_argument(
        "--k",
        type=int,
        nargs="+",
        default=training.SWEEP_CLUSTER_COUNTS,
        help="cluster counts",
    )
    _add_training_args(command, required=True)

    command = add(_retrain, base=dated, destination="model path")
    _add_window_args(command, days=30)
    command.add_argument("--k", type=int, default=20, help="cluster count")
    command.add_argument("--metrics", help="run history to append to")

    command = add(
        _detect, model="model path", output="folder for anomalies and unscorable rows"
    )
    _add_input_args(command)
    _add_layout_args(command)
    command.add_argument(
        "--policy",
        choices=INVALID_ROW_POLICIES,
        default="skip",
        help="what to do with faulty rows",
    )
    command.add_argument(
        "--checkpoint",
        action="store_true",
        help="keep all judged rows in the checkpoint folder",
    )
    _add_training_args(command)

    command = add(
        _detect_recent,
        model="model path",
        base="folder of dated folders",
        output="folder for anomalies",
    )
    _add_window_args(command, days=1)
    command.add_argument(
        "--format", default="parquet", help="csv for raw files, or a table format"
    )
    command.add_argument(
        "--train-days", type=int, help="number of earlier days to take thresholds from"
    )

    command = add(_score, metrics="run history to append to")
    command.add_argument("--model", nargs="+", required=True, help="model paths")
    _add_training_args(command, required=True)

    command = add(
        _export_daily,
        model="model path",
        base=dated,
        output="folder for each day's anomalies",
    )
    command.add_argument(
        "--quarantine", required=True, help="folder for each day's unscorable lines"
    )
    command.add_argument(
        "--redo",
        type=date.fromisoformat,
        nargs="+",
        help="export exactly these days again",
    )
    _add_training_args(command)

    command = add(_compact, base=dated, output="Parquet table to replace")
    _add_window_args(command, days=7)
    command.add_argument(
        "--max-files", type=int, default=MAX_FILES, help="most files to write"
    )

    _add_input_args(
        add(_screen, output="folder for the accepted records and the quarantine")
    )

    command = add(
        _merge_thresholds,
        model="model path",
        table="threshold table",
        cleared="Parquet connections",
    )
    _add_training_args(command)

    command = add(_configured, train="training table", test="table to judge")
    command.add_argument("--config", type=Path, required=True, help="local TOML file")
    command.add_argument("--format", default="parquet", help="format of both tables")

    command = add(
        _stream,
        inbox="folder in which files land",
        output="folder for the result and the saved progress",
    )
    command.add_argument("kind", choices=_STREAM_KINDS)
    command.add_argument("--model", help="model path")
    command.add_argument(
        "--every",
        help="batch interval such as '1 minute'; without it the job ends when caught up",
    )
    command.add_argument("--max-files", type=int, help="most files per batch")
    _add_training_args(command)

    command = add(_train_spark_ml, destination="path for the fitted Spark ML stages")
    command.add_argument("--k", type=int, default=20, help="cluster count")
    _add_training_args(command, required=True)

    add(
        _import_model,
        source="path that Spark ML has saved to",
        destination="model path",
    )

    command = add(_query, data="folder of tables")
    command.add_argument("name", help="module and function below outskirts.queries")
    command.add_argument(
        "--output", help="Parquet table to replace; without it the first rows are shown"
    )
    return parser


def _add_input_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--input", nargs="+", required=True, help="raw files, folders or globs"
    )


def _add_layout_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--schema",
        help="fields of records other than connections, such as 'kind string, size int'",
    )
    command.add_argument(
        "--not-features",
        nargs="+",
        default=(),
        help="fields that are neither number nor category",
    )
    command.add_argument(
        "--line-breaks", action="store_true", help="quoted cells may span lines"
    )


def _add_window_args(command: ArgumentParser, days: int) -> None:
    command.add_argument(
        "--base-date",
        type=date.fromisoformat,
        required=True,
        help="the day after the last one read",
    )
    command.add_argument(
        "--days", type=int, default=days, help="number of days to read"
    )


def _add_training_args(command: ArgumentParser, required: bool = False) -> None:
    meaning = (
        "training data"
        if required
        else "data to take thresholds from, in place of those saved with the model"
    )
    command.add_argument("--train", nargs="+", required=required, help=meaning)
    command.add_argument(
        "--train-format",
        default="csv",
        help="csv for raw files, or a table format such as parquet",
    )
