"""Strict input validation: report invalid feature values and reject input that cannot be scored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.errors import UnscorableInputError
from outskirts.functions.validity import (
    has_finite_numbers,
    is_finite,
    is_known_category,
    unknown_category_count,
)
from outskirts.functions.vectors import raw_numbers
from outskirts.model import Encoding
from outskirts.session import create_small_dataframe

_INVALID_COUNT_COLUMNS = ("null_rows", "not_finite_rows", "unlisted_rows")


def build_validation_report(
    df: DataFrame, encoding: Encoding, key: str | None = None
) -> DataFrame:
    """Count null, non-finite and unknown-category values per feature, with the minimum ``key`` of the affected rows.

    Only invalid rows are exploded by feature, so clean data costs just a scan and a filter.
    """
    spec = encoding.spec
    # One check per feature: true if valid, false if non-finite or an unknown category, null if the value is null.
    category_checks = F.array(
        *(is_known_category(encoding, name) for name in spec.categorical)
    )
    checks = F.concat(F.transform(raw_numbers(spec), is_finite), category_checks)
    is_scorable = has_finite_numbers(spec) & (unknown_category_count(encoding) == 0)
    is_numeric = F.col("position") < len(spec.numeric)
    min_key_aggs = [F.min(key).alias(f"first_{key}")] if key else []
    invalid_counts_df = (
        df.filter(~is_scorable.eqNullSafe(True))
        .select(
            *([key] if key else []), F.posexplode(checks).alias("position", "sound")
        )
        .filter("sound IS NOT TRUE")
        .groupBy("position")
        .agg(
            F.count_if(F.isnull("sound")).alias("null_rows"),
            F.count_if(~F.col("sound") & is_numeric).alias("not_finite_rows"),
            F.count_if(~F.col("sound") & ~is_numeric).alias("unlisted_rows"),
            *min_key_aggs,
        )
    )
    fields_df = create_small_dataframe(
        df.sparkSession, enumerate(spec.names), "position int, field string"
    )
    return (
        fields_df.join(F.broadcast(invalid_counts_df), "position", "left")
        .withColumn("passed", F.isnull("null_rows"))
        .fillna(0, list(_INVALID_COUNT_COLUMNS))
        .drop("position")
    )


def require_scorable(
    df: DataFrame, encoding: Encoding, key: str | None = None
) -> DataFrame:
    """Return the validation report if all rows are valid.

    Otherwise raise ``UnscorableInputError``, which names every invalid field and includes the report.
    """
    lazy_report_df = build_validation_report(df, encoding, key)
    feature_rows = lazy_report_df.collect()
    report_df = create_small_dataframe(
        df.sparkSession, feature_rows, lazy_report_df.schema.toDDL()
    )
    errors = [
        f"{row.field} ({', '.join(f'{column}={row[column]}' for column in _INVALID_COUNT_COLUMNS if row[column])})"
        for row in feature_rows
        if not row.passed
    ]
    if errors:
        raise UnscorableInputError(
            f"the input cannot be scored: {'; '.join(errors)}", report_df
        )
    return report_df
