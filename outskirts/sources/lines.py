"""Read and write headerless CSV files with an explicit schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from outskirts.errors import ConfigurationError
from outskirts.functions.cells import is_blank, parse_record_fields
from outskirts.functions.columns import quoted
from outskirts.model import FeatureSpec
from outskirts.schema import RECORD_SCHEMA
from outskirts.sources.files import load, load_delimited, save_delimited


@dataclass(frozen=True)
class RecordLayout:
    """Layout of raw CSV files. Excluding ``not_features``, string fields are categorical features and the rest numeric.

    With ``line_breaks``, quoted values may span lines. Such files must be well-formed and are not splittable.
    """

    schema: StructType = RECORD_SCHEMA
    not_features: tuple[str, ...] = ("label",)
    line_breaks: bool = False

    def __post_init__(self) -> None:
        if unknown_fields := sorted(set(self.not_features) - set(self.schema.names)):
            raise ConfigurationError(
                f"the schema has no field {', '.join(unknown_fields)}"
            )

    @property
    def spec(self) -> FeatureSpec:
        string_cols = [
            field.name
            for field in self.schema
            if isinstance(field.dataType, StringType)
        ]
        return FeatureSpec.from_schema(self.schema, string_cols, self.not_features)

    def read(self, spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
        if self.line_breaks:
            return load_delimited(spark, paths, self.schema, delimiter=",")
        return read_records(spark, paths, self.schema)


def parse_schema(ddl: str) -> StructType:
    """A schema from text such as ``kind string, size double``."""
    try:
        return StructType.fromDDL(ddl)
    except ParseException as error:
        raise ConfigurationError(f"the schema cannot be read: {ddl}") from error


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Recursively read the text files at ``paths`` into a ``line`` column."""
    return load(spark, paths, "text", recursiveFileLookup=True).withColumnRenamed(
        "value", "line"
    )


def parse_lines(lines_df: DataFrame, schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """Drop blank lines and add typed columns, keeping any parseable fields of malformed lines."""
    return lines_df.filter(~is_blank()).select("*", parse_record_fields(schema))


def read_records(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    """Read records from raw CSV files. Types come from ``schema`` and are never inferred."""
    return parse_lines(read_lines(spark, paths), schema).drop("line")


def write_records(df: DataFrame, path: str) -> bool:
    """Write CSV files that round-trip, except that empty strings become null. Return whether they need ``line_breaks``."""
    return save_delimited(
        df.select(*map(_to_csv_field, df.schema)),
        path,
        "error",
        max_files=None,
        delimiter=",",
    )


def _to_csv_field(field: StructField) -> Column:
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, DoubleType | FloatType):
        return F.replace(value.cast("string"), F.lit("Infinity"), F.lit("Inf")).alias(
            field.name
        )
    return value
