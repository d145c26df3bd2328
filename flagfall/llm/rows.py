"""Row helpers for document operators: row keys, packing columns into a struct, and joining results back."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.operators.joins import broadcast_if_small, join_null_safe

# Rows with the same id and text are duplicates. Rows with a shared or null id but different texts remain distinct.
ROW_KEY = ("doc_id", "text_hash")


def row_key() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def pack_rows(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Pack all input columns into a `row` struct to avoid name collisions, and select `extra_cols` alongside it."""
    return docs.select(F.struct("*").alias("row"), *extra_cols)


def unpack_rows(packed: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns packed by `pack_rows` and append `results`, replacing any columns of the same name."""
    passthrough = (
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in results
    )
    return packed.select(
        *(F.col("row")[name].alias(name) for name in passthrough),
        *(col.alias(name) for name, col in results.items()),
    )


def expand_struct(docs: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct into columns so that downstream filters and projections do not re-evaluate it."""
    packed = pack_rows(docs, F.inline(F.array(struct)))
    return unpack_rows(packed, **{name: F.col(name) for name in packed.columns[1:]})


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Pack `docs` and join them to materialized `results`, which must have one row per `ROW_KEY`.

    Texts are shuffled only if `results` is too large to broadcast.
    """
    return join_null_safe(
        pack_rows(docs, *row_key()), broadcast_if_small(results), ROW_KEY, how
    )


def anti_join_by_row_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose `ROW_KEY` is not in the materialized `excluded_keys`."""
    return unpack_rows(join_results(docs, excluded_keys.select(*ROW_KEY), "left_anti"))


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike `createDataFrame`, it needs no Python workers on the executors."""
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<{schema}>"))
    )
