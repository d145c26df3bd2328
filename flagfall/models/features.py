"""Feature engineering helpers shared across models."""

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.columns import ColumnOrName
from flagfall.functions.rules import is_plausible

_ROWS_PER_TASK = 50_000
_FREQUENT_CELL_ONE_IN = 100
# Scaled-up interaction terms need smaller coefficients, so regularization favours them over the main effects.
_INTERACTION_TERM_SCALE = 10


def filter_plausible_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(is_plausible())


def is_weekend(ts: ColumnOrName) -> Column:
    return F.weekday(ts) >= 5


def build_interaction_terms(
    cells: DataFrame, categorical_cols: Sequence[str]
) -> tuple[SQLTransformer, list[str]]:
    """Return a pipeline stage that adds an interaction term per frequent cell, and the names of the added columns.

    `cells` has one row per combination of `categorical_cols`, with its trip count as `weight`. Without its own term,
    a cell with over 1% of all trips would bias the main effects it shares with others. Fewer than 100 cells qualify.
    """
    hash_expr = f"xxhash64(string(struct({', '.join(categorical_cols)})))"
    is_frequent = (
        F.col("weight") * _FREQUENT_CELL_ONE_IN > cells.select(F.sum("weight")).scalar()
    )
    cell_keys = sorted(
        key for (key,) in cells.filter(is_frequent).selectExpr(hash_expr).collect()
    )
    terms = {
        f"_own_{i}": f"if({hash_expr} = {key}, {_INTERACTION_TERM_SCALE}D, 0D)"
        for i, key in enumerate(cell_keys)
    }
    select_list = ", ".join(["*", *(f"{sql} AS {name}" for name, sql in terms.items())])
    return SQLTransformer(statement=f"SELECT {select_list} FROM __THIS__"), list(terms)


def repartition_deterministically(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort by all columns, since seeded initialization and floating-point sums depend on row layout."""
    return df.repartition(
        row_count // _ROWS_PER_TASK + 1, *df.columns
    ).sortWithinPartitions(*df.columns)


def category_hasher(
    columns: Sequence[str], output_col: str, size: int
) -> FeatureHasher:
    """Build a fixed-size hashed one-hot encoder, which needs no vocabulary and accepts null and unseen values."""
    return FeatureHasher(
        inputCols=list(columns),
        categoricalCols=list(columns),
        outputCol=output_col,
        numFeatures=size,
    )
