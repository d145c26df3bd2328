"""Parsing and type inference for CSV lines with an unknown number of fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.columns import ColumnOrName, as_column
from flagfall.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    is_full_match,
    parse_number,
)

# A quoted or unquoted field and its trailing comma. Possessive quantifiers avoid backtracking on very long fields.
_FIELD_PATTERN = '((?:"[^"]*+")++|[^,]*+),'
_TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into an array of fields, preserving quotes. Commas inside quotes are not delimiters."""
    line = as_column(line)
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, ",", -1)
    )


def field_value(field: ColumnOrName) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    field = as_column(field)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def parse_field(field: ColumnOrName, data_type: str) -> Column:
    """Parse a field as `string`, `bigint` or `double`, returning null if it is empty or invalid for that type."""
    if data_type == "string":
        return field_value(field)
    # Numbers have no embedded quotes. A simple trim keeps the generated code small enough for the JVM to compile.
    return parse_number(F.btrim(field, F.lit('"')), data_type)


def infer_value_type(value: ColumnOrName) -> Column:
    """Infer a value's narrowest type: `integer`, `double`, `timestamp` or `string`. Return null for null input."""
    value = as_column(value)
    return (
        F.when(value.isNull(), None)
        .when(is_full_match(value, INTEGER_PATTERN), "integer")
        .when(is_full_match(value, f"{DECIMAL_PATTERN}|NaN"), "double")
        .when(
            is_full_match(value, _TIMESTAMP_PATTERN)
            & value.try_cast("timestamp_ntz").isNotNull(),
            "timestamp",
        )
        .otherwise("string")
    )


def widest_type(value_types: ColumnOrName) -> Column:
    """Resolve a column's type from an array of its distinct `infer_value_type` results, or `string` if it has none."""
    value_types = F.array_join(F.sort_array(value_types), ",")
    return (
        F.when(value_types.isin("integer", "timestamp"), value_types)
        .when(value_types.isin("double", "double,integer"), "double")
        .otherwise("string")
    )
