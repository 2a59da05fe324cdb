"""Parse the cells of a raw CSV line.

Double quotes may enclose a whole cell; any other quote is literal text, and whitespace is not trimmed. An empty,
missing or malformed cell becomes null without affecting the others; cells beyond the schema are dropped. Simple lines
use Spark's CSV parser. It is too lenient with numbers and quotes for the rest, which are split and validated here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from outskirts.functions.columns import constant_array, quoted
from outskirts.functions.validity import is_complete, is_valid_sql
from outskirts.functions.vectors import raw_numbers
from outskirts.model import FeatureSpec

# Accepted numeric formats in raw input.
INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf|-Inf"

_QUOTED_CELL_PATTERN = '"(?:[^"]++|"")*+"'


def is_blank() -> Column:
    """Check whether ``line`` is empty or contains only spaces. Every other line is treated as a record."""
    return F.trim("line") == ""


def parse_record_fields(schema: StructType) -> Column:
    """Expand ``line`` into the typed fields of ``schema``, parsing it once regardless of how many fields are used."""
    plain_line_pattern = ",".join(_plain_cell_pattern(field) for field in schema)
    schema_ddl = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    # Cap maxColumns: the parser clears a buffer of that size (over 20,000 by default) after every line.
    csv_options = f"map('maxColumns', '{len(schema) + 1}')"
    validated_fields = ", ".join(
        f"{_validated_cell_sql(i, field)} AS {quoted(field.name)}"
        for i, field in enumerate(schema)
    )
    return F.inline(
        F.expr(
            f"""if(line RLIKE r'^{plain_line_pattern}\\z',
                   array(from_csv(line, r'{schema_ddl}', {csv_options})),
                   transform(array({_split_cells_sql(schema)}), cells -> struct({validated_fields})))"""
        )
    )


def first_invalid_feature(schema: StructType, spec: FeatureSpec) -> Column:
    """Return the name of the first null, NaN or infinite feature in schema order, or null if all are valid."""
    features = [name for name in schema.names if name in spec.columns]
    valid_flags = F.expr(
        f"array({', '.join(is_valid_sql(spec, name) for name in features)})"
    )
    invalid_names = F.zip_with(
        valid_flags,
        constant_array(features, "string"),
        lambda is_valid, name: F.when(is_valid, None).otherwise(name),
    )
    return F.when(is_complete(spec), None).otherwise(
        F.get(F.array_compact(invalid_names), 0)
    )


def rejection_reason(schema: StructType, spec: FeatureSpec, field: Column) -> Column:
    """Return the reason ``field`` of ``line`` is invalid: 'missing', 'empty', 'unreadable' or 'not_finite'."""
    cells = F.expr(_split_cells_sql(schema))
    cell = F.get(
        cells,
        F.array_position(constant_array(schema.names, "string"), field).cast("int") - 1,
    )
    numbers_by_name = F.map_from_arrays(
        constant_array(spec.numeric, "string"), raw_numbers(spec)
    )
    return (
        F.when(F.isnull(field), None)
        .when(F.isnull(cell), "missing")
        .when(cell == "", "empty")
        .when(F.isnull(numbers_by_name[field]), "unreadable")
        .otherwise("not_finite")
    )


def _split_cells_sql(schema: StructType) -> str:
    """Build SQL that extracts the leading cells of ``line`` as text, for both parsed values and rejection reasons."""
    raw_cells = f"slice(regexp_extract_all(line || ',', r'({_QUOTED_CELL_PATTERN}|[^,]*+),', 1), 1, {len(schema)})"
    unquoted = """replace(substr(cell, 2, length(cell) - 2), '""', '"')"""
    return f"transform({raw_cells}, cell -> if(cell RLIKE r'^{_QUOTED_CELL_PATTERN}\\z', {unquoted}, cell))"


def _plain_cell_pattern(field: StructField) -> str:
    """Return the fast-path cell regex. Digits are listed: Java matches a list in one lookup, faster than a range."""
    return "[-+.0123456789]*" if isinstance(field.dataType, NumericType) else '[^,"]*'


def _validated_cell_sql(position: int, field: StructField) -> str:
    cell = f"get(cells, {position})"
    if isinstance(field.dataType, StringType):
        return f"if({cell} = '', NULL, {cell})"
    cast_sql = f"try_cast({cell} AS {field.dataType.simpleString()})"
    if isinstance(field.dataType, IntegralType):
        return f"if({cell} RLIKE r'^({INTEGER_PATTERN})\\z', {cast_sql}, NULL)"
    if isinstance(field.dataType, FractionalType):
        return f"if({cell} RLIKE r'^({DECIMAL_PATTERN})\\z', {cast_sql}, NULL)"
    return cast_sql
