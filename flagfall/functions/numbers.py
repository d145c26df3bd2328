"""Numeric validation, parsing and formatting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.columns import ColumnOrName, as_column, quoted

INTEGER_PATTERN = "[+-]?[0-9]++"
DECIMAL_PATTERN = "[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite; null for null input. Spark orders NaN above infinity."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def signed_log(value: ColumnOrName) -> Column:
    """Apply an order-preserving log transform that also handles zero and negative values."""
    return F.signum(value) * F.log1p(F.abs(value))


def hashed_fraction(seed: int, *columns: str) -> Column:
    """Hash `seed` and `columns` to a deterministic pseudorandom value, uniformly distributed in (0, 1]."""
    return F.expr(
        f"(shiftrightunsigned(xxhash64({seed:d}, {', '.join(columns)}), 11) + 1) / pow(2, 53)"
    )


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_number(text: ColumnOrName, data_type: str) -> Column:
    """Parse a base-10 number, with optional surrounding spaces, as `bigint` or `double`; null for other input.

    A cast alone would also accept `NaN`, `inf`, `1d` and hexadecimal floats.
    """
    pattern = {"bigint": INTEGER_PATTERN, "double": DECIMAL_PATTERN}[data_type]
    text = as_column(text)
    return F.when(is_full_match(text, f" *+{pattern} *+"), text.try_cast(data_type))


def double_as_text(column: str) -> Column:
    """Format a double with the fewest digits that round-trip.

    Before Java 19, a cast emits extra digits for some very large and very small values, such as
    `1.9999999999999998E23` for 2e23. These are reformatted at the lowest precision (15 to 17 digits) that round-trips.
    """
    value = quoted(column)
    candidates = ", ".join(
        f"format_string('%.{digits - 1}E', {value})" for digits in (15, 16, 17)
    )
    shortest = f"filter(array({candidates}, string({value})), _digits -> try_cast(_digits AS double) = {value})[0]"
    normalized = f"regexp_replace({shortest}, '([.][0-9]+?)0*E[+]?(-?)0*', '$1E$2')"
    is_extreme = f"abs({value}) NOT BETWEEN 1e-3 AND 1e15 AND {value} != 0 AND abs({value}) < double('inf')"
    return F.expr(f"if({is_extreme}, {normalized}, string({value}))")
