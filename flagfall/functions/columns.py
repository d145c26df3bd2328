"""Helpers for column references and window specifications."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def window_by(*columns: str) -> WindowSpec:
    """Return a window equivalent to `Window.partitionBy(*columns)` that sorts faster on large tables.

    Spark compares the first sort key faster than the rest, so a hash of all partition keys is prepended.
    """
    return Window.partitionBy(F.xxhash64(*columns), *columns)
