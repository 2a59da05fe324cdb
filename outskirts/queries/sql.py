"""DuckDB common table expressions (CTEs) used to build the ``*_SQL`` reference queries.

They use a brute-force approach, with dense vectors and every row compared with every
cluster center, and share no logic with the Spark implementation they validate.
"""

from __future__ import annotations

from outskirts.schema import CONNECTION_FEATURES, RECORD_SCHEMA

NUMERIC_FEATURES = CONNECTION_FEATURES.numeric
CATEGORICAL_FEATURES = CONNECTION_FEATURES.categorical
RECORD_COLUMNS = ", ".join(f'"{name}"' for name in RECORD_SCHEMA.names)
FEATURE_COLUMNS = ", ".join(
    f'"{name}"' for name in RECORD_SCHEMA.names if name != "label"
)
NUMERIC_ARRAY = "[" + ", ".join(f'"{name}"::DOUBLE' for name in NUMERIC_FEATURES) + "]"
IS_FINITE = (
    "coalesce("
    + " AND ".join(f'isfinite("{name}"::DOUBLE)' for name in NUMERIC_FEATURES)
    + ", false)"
)
IS_COMPLETE = (
    f"({IS_FINITE} AND "
    + " AND ".join(f"{name} IS NOT NULL" for name in CATEGORICAL_FEATURES)
    + ")"
)
HAS_KNOWN_CATEGORIES = " AND ".join(
    f"list_contains({name}s, {name})" for name in CATEGORICAL_FEATURES
)
SLOT_NAMES = f"{list(NUMERIC_FEATURES)} || " + " || ".join(
    f"['{name}=' || value FOR value IN {name}s]" for name in CATEGORICAL_FEATURES
)
DISTINCT_TEST_ROWS = "(SELECT DISTINCT * FROM test_connections)"
DEPLOYED_MODEL_FILTER = "model_name = 'k40'"
SWEEP_MODEL_FILTER = "model_name <> 'old_k40'"

_SCALED_VECTOR = "list_transform(unscaled, lambda entry, slot: if(stds[slot] = 0, 0, entry / stds[slot]))"
_NUMERIC_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Inf",
}


def one_hot(name: str) -> str:
    return f"[if(value = {name}, 1, 0)::DOUBLE FOR value IN {name}s]"


def vectors(source: str, models: str, join_condition: str) -> str:
    """Build a subquery that joins ``source`` to ``models`` and adds the ``unscaled`` and scaled ``features`` vectors."""
    return f"""(
        SELECT *, {_SCALED_VECTOR} AS features
        FROM (SELECT *, {NUMERIC_ARRAY} || {" || ".join(map(one_hot, CATEGORICAL_FEATURES))} AS unscaled
              FROM {source} JOIN {models} ON {join_condition}))"""


def build_assignment_subquery(
    source: str, models: str = DEPLOYED_MODEL_FILTER, keep_unknown: bool = False
) -> str:
    """Build a subquery adding ``prediction`` and ``dist`` to scorable rows for each model matching the ``models`` filter."""
    models_subquery = f"(SELECT * FROM saved_models WHERE {models})"
    return f"""(
        SELECT * EXCLUDE (dists), (list_position(dists, list_min(dists)) - 1)::INT AS prediction,
               list_min(dists) AS dist
        FROM (SELECT * EXCLUDE (centers), [list_distance(features, center) FOR center IN centers] AS dists
              FROM {vectors(source, models_subquery, IS_FINITE if keep_unknown else f"{IS_FINITE} AND {HAS_KNOWN_CATEGORIES}")}))"""


def trained(models: str = DEPLOYED_MODEL_FILTER, keep_unknown: bool = False) -> str:
    """Build the CTEs ``trained`` (training rows with cluster assignments) and ``clusters`` (per-cluster statistics)."""
    return f"""
    trained AS {build_assignment_subquery("train_connections", models, keep_unknown)},
    clusters AS (
        SELECT model_name, prediction, center, k, coalesce(train_rows, 0) AS train_rows,
               coalesce(threshold, 0) AS threshold, coalesce(mean_dist, 0) AS mean_dist
        FROM (SELECT model_name, unnest(range(len(centers)))::INT AS prediction, unnest(centers) AS center,
                     len(centers)::INT AS k
              FROM saved_models WHERE {models})
        LEFT JOIN (SELECT model_name, prediction, count(*) AS train_rows, max(dist) AS threshold, avg(dist) AS mean_dist
                   FROM trained GROUP BY ALL) USING (model_name, prediction))"""


def build_detection_ctes(
    source: str = "test_connections",
    models: str = DEPLOYED_MODEL_FILTER,
    keep_unknown: bool = False,
) -> str:
    """Build the training CTEs plus ``judged``: scorable ``source`` rows with their ``threshold`` and ``alarm`` flag."""
    return f"""{trained(models, keep_unknown)},
    judged AS (
        SELECT tested.*, k, threshold, dist > threshold AS alarm
        FROM {build_assignment_subquery(source, models, keep_unknown)} AS tested JOIN clusters USING (model_name, prediction))"""


def records(lines_table: str) -> str:
    """Build a subquery that parses the non-blank CSV lines in ``lines_table`` into ``cells`` and typed columns."""
    typed_columns = []
    for position, field in enumerate(RECORD_SCHEMA, start=1):
        expr = f"nullif(cells[{position}], '')"
        data_type = field.dataType.simpleString()
        if data_type in _NUMERIC_PATTERNS:
            expr = f"if(regexp_full_match({expr}, '{_NUMERIC_PATTERNS[data_type]}'), try_cast({expr} AS {data_type}), NULL)"
        typed_columns.append(f'{expr} AS "{field.name}"')
    return f"""(
        SELECT *, {", ".join(typed_columns)}
        FROM (SELECT *, [if(regexp_full_match(cell, '"([^"]|"")*"'), replace(cell[2:-2], '""', '"'), cell)
                         FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
              FROM {lines_table} WHERE NOT regexp_full_match(line, ' *')))"""
