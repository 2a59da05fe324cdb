"""Fit a standard Spark ML K-means pipeline, and convert models to and from that format."""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import accumulate

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import (
    OneHotEncoder,
    OneHotEncoderModel,
    SQLTransformer,
    StandardScaler,
    StandardScalerModel,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.linalg import DenseVector
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.errors import InvalidInputError, InvalidModelError
from outskirts.functions.columns import quoted
from outskirts.model import ClusterModel, Encoding, FeatureSpec
from outskirts.session import persisted

# Cached vectors are over 10x the size of the same rows in a columnar file, so input splits are too large for them.
MAX_TASK_ROWS = 250_000

# Spark ML's OneHotEncoder fails on empty strings, so it is given a prefixed copy of each categorical column.
_VALUE_PREFIX = "="
_COLUMN_SUFFIX = "_marked"

# A categorical column name and its categories in index order.
_ColumnCategories = tuple[str, tuple[str, ...]]


def fit_spark_ml(
    complete_df: DataFrame, spec: FeatureSpec, k: int, seed: int
) -> PipelineModel:
    """Index, one-hot encode, assemble, scale and cluster rows with no missing features, using built-in Spark ML stages.

    The assembled vectors are cached to avoid recomputing them for the scaler and each K-means iteration.
    The input is repartitioned if any partition exceeds ``MAX_TASK_ROWS``. Spark ML samples its initial centers
    per partition, so the result depends on both the seed and the partitioning.
    """
    *encoders, assembler, scaler = _build_preprocessing_stages(spec)
    feature_model = Pipeline(stages=[*encoders, assembler]).fit(complete_df)
    with persisted(
        feature_model.transform(_limit_partition_size(complete_df)).select(
            "features_vector"
        )
    ) as features_df:
        _require_distinct_vectors(features_df, k)
        clustering_model = Pipeline(stages=[scaler, KMeans(k=k, seed=seed)]).fit(
            features_df
        )
    return PipelineModel([*feature_model.stages, *clustering_model.stages])


def to_spark_ml(spark: SparkSession, model: ClusterModel) -> PipelineModel:
    """Convert a model's categories, standard deviations and centers to a pipeline that needs only Spark for inference.

    PySpark can only create these stages by fitting them, so they are constructed directly from their JVM classes.
    """
    if model.spec.vector:
        raise InvalidModelError(
            "a model of ready-made vectors has no Spark ML pipeline"
        )
    *encoders, assembler, scaler = _build_preprocessing_stages(model.spec)
    if encoders:
        marker_stage, indexer, encoder = encoders
        labels = [
            [_VALUE_PREFIX + value for value in values]
            for values in model.encoding.categories
        ]
        encoders = [
            marker_stage,
            *map(
                StringIndexerModel.from_labels,
                labels,
                indexer.getInputCols(),
                indexer.getOutputCols(),
            ),
            _build_fitted_stage(
                encoder,
                JavaWrapper._new_java_array(list(map(len, labels)), spark._jvm.int),
            ),
        ]
    scaler_model = _build_fitted_stage(
        scaler,
        DenseVector(model.encoding.stds),
        DenseVector(np.zeros(model.encoding.slots)),
    )
    mllib = spark._jvm.org.apache.spark.mllib
    centers = [
        mllib.linalg.Vectors.parse(str(center).replace(" ", ""))
        for center in model.centers.tolist()
    ]
    mllib_model = mllib.clustering.KMeansModel(
        JavaWrapper._new_java_array(centers, mllib.linalg.Vector)
    )
    return PipelineModel(
        [
            *encoders,
            assembler,
            scaler_model,
            _build_fitted_stage(KMeans(k=max(model.k, 2)), mllib_model),
        ]
    )


def load_spark_ml(path: str, name: str = "imported") -> ClusterModel:
    """Load a saved pipeline of indexers, one-hot encoders, assembler, scaler and K-means as an equivalent model.

    The assembler may list its columns in any order; vector slots are reordered to put numeric features first.
    """
    match PipelineModel.load(path).stages:
        case [
            *encoders,
            VectorAssembler() as assembler,
            StandardScalerModel() as scaler,
            KMeansModel() as kmeans,
        ]:
            one_hot_columns = _get_one_hot_columns(encoders)
        case _:
            raise InvalidModelError(
                "the last stages must be an assembler, a standard scaler and K-means"
            )
    if (
        scaler.getWithMean()
        or not scaler.getWithStd()
        or kmeans.getDistanceMeasure() != "euclidean"
    ):
        raise InvalidModelError(
            "only Euclidean K-means on scaled, uncentred features can be imported"
        )

    input_cols = assembler.getInputCols()
    widths = [
        len(one_hot_columns[column][1]) if column in one_hot_columns else 1
        for column in input_cols
    ]
    if sum(widths) != len(scaler.std):
        raise InvalidModelError(
            "every category must have exactly one slot, and every other input be one number"
        )
    slots = {
        column: range(stop - width, stop)
        for column, width, stop in zip(input_cols, widths, accumulate(widths))
    }
    numeric_cols = [column for column in input_cols if column not in one_hot_columns]
    encoded_cols = [column for column in input_cols if column in one_hot_columns]
    slot_order = [
        slot for column in numeric_cols + encoded_cols for slot in slots[column]
    ]

    categories = dict(one_hot_columns[column] for column in encoded_cols)
    stds = tuple(scaler.std.toArray()[slot_order].tolist())
    encoding = Encoding(
        FeatureSpec(tuple(numeric_cols), tuple(categories)),
        tuple(categories.values()),
        stds,
    )
    return ClusterModel(
        encoding, np.array(kmeans.clusterCenters())[:, slot_order], name
    )


def _limit_partition_size(df: DataFrame) -> DataFrame:
    partition_sizes_df = df.groupBy(F.spark_partition_id()).count()
    total_rows, max_partition_rows = partition_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    if not total_rows or max_partition_rows <= MAX_TASK_ROWS:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        parallelism * math.ceil(total_rows / (parallelism * MAX_TASK_ROWS))
    )


def _build_preprocessing_stages(spec: FeatureSpec) -> list[Estimator | Transformer]:
    marked_cols, index_cols, vector_cols = (
        [f"{name}{suffix}" for name in spec.categorical]
        for suffix in (_COLUMN_SUFFIX, "_index", "_vec")
    )
    encoders = [
        SQLTransformer(statement=_build_marker_sql(spec.categorical)),
        StringIndexer(inputCols=marked_cols, outputCols=index_cols),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols, dropLast=False),
    ]
    assembler = VectorAssembler(
        inputCols=[*spec.numeric, *vector_cols], outputCol="features_vector"
    )
    scaler = StandardScaler(
        inputCol="features_vector", outputCol="features", withStd=True, withMean=False
    )
    return [*(encoders if spec.categorical else []), assembler, scaler]


def _build_fitted_stage(estimator: Estimator, *fitted_params: object) -> Transformer:
    """Build the model for ``estimator`` directly from ``fitted_params``, without fitting."""
    java_class = f"{estimator._java_obj.getClass().getName()}Model"
    java_model = JavaWrapper._new_java_obj(java_class, estimator.uid, *fitted_params)
    return estimator._copyValues(estimator._create_model(java_model))


def _require_distinct_vectors(features_df: DataFrame, k: int) -> None:
    """Require at least k distinct vectors, since Spark ML otherwise fails with an obscure error.

    The exact count runs only if the approximate count is below 2 * k.
    """
    (approx_count,) = features_df.agg(
        F.approx_count_distinct(F.xxhash64("features_vector"))
    ).first()
    if approx_count < 2 * k and (distinct_count := features_df.distinct().count()) < k:
        raise InvalidInputError(
            f"k = {k} exceeds the {distinct_count} distinct vectors"
        )


def _build_marker_sql(columns: Iterable[str]) -> str:
    select_exprs = (
        f"concat('{_VALUE_PREFIX}', {quoted(name)}) AS {quoted(name + _COLUMN_SUFFIX)}"
        for name in columns
    )
    return f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"


def _get_one_hot_columns(stages: list[Transformer]) -> dict[str, _ColumnCategories]:
    """Map each one-hot output column to its source column and that column's categories in index order."""
    if stages and isinstance(stages[0], SQLTransformer):
        return _strip_markers(stages[0], _get_one_hot_columns(stages[1:]))
    indexed, encoded = {}, {}
    for stage in stages:
        if isinstance(stage, StringIndexerModel):
            for (source, output), values in zip(
                _get_input_output_columns(stage), stage.labelsArray
            ):
                indexed[output] = (source, tuple(values))
        elif isinstance(stage, OneHotEncoderModel):
            encoded.update(
                {
                    output: indexed[source]
                    for source, output in _get_input_output_columns(stage)
                    if source in indexed
                }
            )
        else:
            raise InvalidModelError(
                f"a stage of type {type(stage).__name__} cannot be imported"
            )
    return encoded


def _strip_markers(
    marker_stage: SQLTransformer, marked_cols: dict[str, _ColumnCategories]
) -> dict[str, _ColumnCategories]:
    unmarked_cols = {
        output: (
            source.removesuffix(_COLUMN_SUFFIX),
            tuple(value.removeprefix(_VALUE_PREFIX) for value in values),
        )
        for output, (source, values) in marked_cols.items()
    }
    if marker_stage.getStatement() != _build_marker_sql(
        source for source, _ in unmarked_cols.values()
    ):
        raise InvalidModelError(
            "an SQL stage that changes the features cannot be imported"
        )
    return unmarked_cols


def _get_input_output_columns(
    stage: StringIndexerModel | OneHotEncoderModel,
) -> list[tuple[str, str]]:
    if stage.isSet("inputCols"):
        return list(zip(stage.getInputCols(), stage.getOutputCols()))
    return [(stage.getInputCol(), stage.getOutputCol())]
