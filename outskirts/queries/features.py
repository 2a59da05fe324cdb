"""Queries for input profiling, validation and feature engineering."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.errors import UnscorableInputError
from outskirts.functions.validity import has_finite_numbers, is_complete
from outskirts.model import FeatureSpec
from outskirts.operators.blocks import uncached_blocks
from outskirts.operators.preparation import (
    fit_categories,
    fit_encoding,
    fit_statistics,
    index_categories,
    get_index_columns,
    with_features,
    with_one_hot,
)
from outskirts.operators.sampling import SAMPLE_SEED, draw_sample, count_dataset_rows
from outskirts.operators.sparse import sparse_features
from outskirts.operators.traffic import compute_traffic_features
from outskirts.plans.detection import assign_strictly
from outskirts.operators.traffic import compute_traffic_features
from outskirts.plans.training import SWEEP_CLUSTER_COUNTS
from outskirts.queries import sql
from outskirts.queries.inputs import Inputs
from outskirts.schema import CONNECTION_FEATURES
from outskirts.session import work_folder

log = logging.getLogger(__name__)


def _build_preparation_ctes(
    categorical_columns: tuple[str, ...] = sql.CATEGORICAL_FEATURES,
    condition: str = sql.IS_COMPLETE,
) -> str:
    """Build CTEs for the ``used`` training rows, indexed ``categories``, feature ``slots`` and ``fitted`` encoding."""
    category_index_sql = " UNION ALL ".join(
        f"""SELECT {position} AS position, '{name}' AS field, {name}::VARCHAR AS category, count(*) AS row_count,
                   (row_number() OVER (ORDER BY count(*) DESC, {name}) - 1)::INT AS category_index
            FROM used GROUP BY {name}"""
        for position, name in enumerate(categorical_columns)
    )
    category_lists_sql = ", ".join(
        f"(SELECT list(category ORDER BY category_index) FROM categories WHERE field = '{name}') AS {name}s"
        for name in sql.CATEGORICAL_FEATURES
    )
    return f"""
    used AS (FROM train_connections WHERE {condition}),
    categories AS ({category_index_sql}),
    numbers AS (
        SELECT conn_id, unnest(range({len(sql.NUMERIC_FEATURES)}))::INT AS slot, unnest({list(sql.NUMERIC_FEATURES)}) AS slot_name,
               unnest({sql.NUMERIC_ARRAY}) AS entry
        FROM used),
    slots AS (
        SELECT slot, slot_name, avg(entry) AS mean, if(min(entry) = max(entry), 0, stddev_samp(entry)) AS std
        FROM numbers GROUP BY ALL
        UNION ALL
        SELECT (row_number() OVER (ORDER BY position, category_index) + {len(sql.NUMERIC_FEATURES) - 1})::INT,
               field || '=' || category, row_count / n,
               if(row_count = n, 0, sqrt((row_count - row_count * row_count / n) / (n - 1)))
        FROM (SELECT *, (SELECT count(*) FROM used) AS n FROM categories)),
    fitted AS (SELECT {category_lists_sql}, (SELECT list(std ORDER BY slot) FROM slots) AS stds)"""


def dataset_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, sampled, complete and distinct records per dataset, and check whether the largest k can be fitted."""
    inputs = Inputs(spark, data_dir)
    train_counts_df = count_dataset_rows(inputs.train, CONNECTION_FEATURES).select(
        F.lit("train").alias("dataset"), "*"
    )
    test_counts_df = count_dataset_rows(inputs.test, CONNECTION_FEATURES).select(
        F.lit("test").alias("dataset"), "*"
    )
    return train_counts_df.union(test_counts_df).withColumn(
        "fits_sweep", F.col("distinct_records") >= max(SWEEP_CLUSTER_COUNTS)
    )


DATASET_SIZE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, count(*) AS total_rows, count(*) AS sampled_rows,
               count(*) FILTER ({sql.IS_COMPLETE}) AS complete_rows,
               count(DISTINCT ({sql.FEATURE_COLUMNS})) FILTER ({sql.IS_COMPLETE}) AS distinct_records,
               distinct_records >= 100 AS fits_sweep
        FROM {name}_connections""" for name in ("train", "test")
)


def sample_training_rows(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Draw a reproducible random sample of the training connections without replacement."""
    sample = draw_sample(Inputs(spark, data_dir).train, fraction, seed, key="conn_id")
    return sample.rows.select("conn_id", "service", "src_bytes", "label")


def strict_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test rows in strict mode and return the per-feature validation report, even if validation fails."""
    inputs = Inputs(spark, data_dir)
    try:
        return assign_strictly(
            inputs.test,
            inputs.deployed_model(),
            work_folder(spark, "strict"),
            key="conn_id",
        )
    except UnscorableInputError as error:
        log.info("%s", error)
        return error.report


_FIELD_CHECKS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS field, conn_id, "{name}" IS NULL AS is_null,
               {f'NOT isfinite("{name}"::DOUBLE)' if name in sql.NUMERIC_FEATURES else "false"} AS not_finite,
               {"false" if name in sql.NUMERIC_FEATURES else f"NOT list_contains({name}s, {name})"} AS unlisted
        FROM test_connections JOIN saved_models ON {sql.DEPLOYED_MODEL_FILTER}"""
    for name in CONNECTION_FEATURES.columns
)
STRICT_INPUT_CHECK_SQL = f"""
    SELECT field, count(*) FILTER (is_null) AS null_rows, count(*) FILTER (not_finite) AS not_finite_rows,
           count(*) FILTER (unlisted) AS unlisted_rows,
           min(conn_id) FILTER (is_null OR not_finite OR unlisted) AS first_conn_id, first_conn_id IS NULL AS passed
    FROM (SELECT unnest({list(CONNECTION_FEATURES.columns)}) AS field) LEFT JOIN ({_FIELD_CHECKS_SQL}) USING (field)
    GROUP BY field
"""


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each categorical column's values by descending frequency in complete training rows."""
    return index_categories(Inputs(spark, data_dir).train, CONNECTION_FEATURES)


CATEGORY_INDEX_SQL = f"WITH {_build_preparation_ctes()} SELECT field, category, category_index, row_count FROM categories"


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category indexes and one-hot arrays for each complete training connection."""
    train_df = Inputs(spark, data_dir).train
    spec = CONNECTION_FEATURES
    encoded_df = with_one_hot(
        train_df.filter(is_complete(spec)), fit_categories(train_df, spec)
    )
    return encoded_df.select(
        "conn_id",
        *get_index_columns(spec),
        *(f"{name}_vec" for name in spec.categorical),
    )


_INDEX_COLUMNS_SQL = ", ".join(
    f"coalesce(list_position({name}s, {name}) - 1, len({name}s))::INT AS {name}_index"
    for name in sql.CATEGORICAL_FEATURES
)
ONE_HOT_ENCODE_SQL = f"""
    WITH {_build_preparation_ctes()}
    SELECT conn_id, {_INDEX_COLUMNS_SQL}, {", ".join(f"{sql.one_hot(name)} AS {name}_vec" for name in sql.CATEGORICAL_FEATURES)}
    FROM {sql.vectors("used", "fitted", "true")}
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble an unscaled vector of numeric and one-hot features for each complete training connection."""
    train_df = Inputs(spark, data_dir).train
    spec = CONNECTION_FEATURES
    assembled_df = with_features(
        train_df.filter(is_complete(spec)),
        fit_categories(train_df, spec),
        "features_vector",
    )
    return assembled_df.select("conn_id", "features_vector")


ASSEMBLE_FEATURES_SQL = f"""
    WITH {_build_preparation_ctes()} SELECT conn_id, unscaled AS features_vector FROM {sql.vectors("used", "fitted", "true")}
"""


def feature_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, mean and sample standard deviation of each feature vector slot."""
    return fit_statistics(
        uncached_blocks(Inputs(spark, data_dir).train, CONNECTION_FEATURES)
    ).table(spark)


FEATURE_DEVIATIONS_SQL = (
    f"WITH {_build_preparation_ctes()} SELECT *, std = 0 AS is_constant FROM slots"
)


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clustering features for each complete training connection, scaled to unit standard deviation."""
    train_df = Inputs(spark, data_dir).train
    spec = CONNECTION_FEATURES
    return with_features(
        train_df.filter(is_complete(spec)), fit_encoding(train_df, spec)
    ).select("conn_id", "features")


SCALED_FEATURES_SQL = f"WITH {_build_preparation_ctes()} SELECT conn_id, features FROM {sql.vectors('used', 'fitted', 'true')}"


def prepare_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the encoding fitted on training data to test rows; unseen and null categories share an extra slot."""
    inputs = Inputs(spark, data_dir)
    spec = CONNECTION_FEATURES
    finite_df = inputs.test.filter(has_finite_numbers(spec))
    prepared_df = with_features(
        finite_df, fit_encoding(inputs.train, spec), unseen_slot=True
    )
    return prepared_df.select("conn_id", *get_index_columns(spec), "features")


PREPARE_TEST_ROWS_SQL = f"""
    WITH {_build_preparation_ctes()}
    SELECT conn_id, {_INDEX_COLUMNS_SQL},
           features[:a] || [0.0] || features[a + 1:b] || [0.0] || features[b + 1:] || [0.0] AS features
    FROM (SELECT *, {len(sql.NUMERIC_FEATURES)} + len(protocol_types) AS a, a + len(services) AS b
          FROM {sql.vectors("test_connections", "fitted", sql.IS_FINITE)})
"""


def wide_sparse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scaled sparse vectors with ``host_id`` one-hot encoded as a fourth categorical feature."""
    spec = FeatureSpec(
        CONNECTION_FEATURES.numeric, (*CONNECTION_FEATURES.categorical, "host_id")
    )
    return sparse_features(Inputs(spark, data_dir).train, spec, key="conn_id")


_CATEGORICAL_WITH_HOST = (*sql.CATEGORICAL_FEATURES, "host_id")
WIDE_SPARSE_FEATURES_SQL = f"""
    WITH {_build_preparation_ctes(_CATEGORICAL_WITH_HOST, f"{sql.IS_COMPLETE} AND host_id IS NOT NULL")},
    entries AS (
        SELECT conn_id, slot_name, entry FROM numbers
        UNION ALL SELECT conn_id, unnest([{", ".join(f"'{name}=' || {name}" for name in _CATEGORICAL_WITH_HOST)}]), 1 FROM used)
    SELECT conn_id, (SELECT count(*) FROM slots)::INT AS slots,
           coalesce(list(slot ORDER BY slot) FILTER (entry <> 0 AND std > 0), []) AS slot_indexes,
           coalesce(list(entry / std ORDER BY slot) FILTER (entry <> 0 AND std > 0), []) AS slot_values
    FROM entries JOIN slots USING (slot_name) GROUP BY conn_id
"""


def derive_traffic_features(
    spark: SparkSession, data_dir: str, windows_s: tuple[int, ...] = (2, 3600)
) -> DataFrame:
    """Compute rolling traffic counts and rates per connection using only host, start time, service and flag."""
    return compute_traffic_features(Inputs(spark, data_dir).train, windows_s)


DERIVE_TRAFFIC_FEATURES_SQL = """
    WITH used AS (FROM train_connections WHERE COLUMNS('^(host_id|started_at|service|flag)$') IS NOT NULL),
    pasts AS (
        SELECT own.conn_id, window_s, past.flag, past.host_id = own.host_id AS host, past.service = own.service AS srv
        FROM (SELECT *, unnest([2, 3600]) AS window_s FROM used) AS own
        JOIN used AS past ON past.started_at BETWEEN own.started_at - to_seconds(window_s) AND own.started_at)
    SELECT conn_id, window_s, (count(*) FILTER (host))::INT AS count, (count(*) FILTER (srv))::INT AS srv_count,
           avg((flag = 'no_reply')::INT) FILTER (host) AS serror_rate,
           avg((flag = 'no_reply')::INT) FILTER (srv) AS srv_serror_rate,
           avg((flag = 'refused')::INT) FILTER (host) AS rerror_rate,
           avg((flag = 'refused')::INT) FILTER (srv) AS srv_rerror_rate,
           avg(srv::INT) FILTER (host) AS same_srv_rate, avg((NOT srv)::INT) FILTER (host) AS diff_srv_rate,
           avg((NOT host)::INT) FILTER (srv) AS srv_diff_host_rate
    FROM pasts GROUP BY ALL
"""
