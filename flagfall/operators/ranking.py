"""Row ranking, indexing and replication that avoid shuffling a large table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.columns import ColumnOrName
from flagfall.operators.joins import broadcast_if_small
from flagfall.sources.workspace import materialize


def top_k(
    df: DataFrame, k: int, by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the top `k` rows per group with a 1-based `rank`. Each task shuffles only its local top `k`."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def preview_rows(
    df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return the first `n` rows in ascending order, nulls last, with a 1-based `row_no`.

    Sorts by all columns by default, so the preview is deterministic even for a table without a key.
    """
    sort_columns = [F.asc_nulls_last(name) for name in order_by or df.columns]
    return (
        df.orderBy(*sort_columns)
        .limit(n)
        .withColumn("row_no", F.row_number().over(Window.orderBy(*sort_columns)))
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[str], index_column: str
) -> DataFrame:
    """Add a consecutive 0-based row index in ascending `order_by` order.

    Rows are range-partitioned, numbered within each partition, then offset by the sizes of the preceding partitions.
    Salting the sort key lets rows with equal keys span partitions. `df` must be read from files with no upstream
    shuffle, so that a retried task assigns each row the same salt; `materialize` any other DataFrame first.
    """
    partitioned = materialize(
        df.withColumn("_salt", F.monotonically_increasing_id())
        .repartitionByRange(*order_by, "_salt")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
        .drop("_salt")
    )
    partition_stats = partitioned.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("_id").alias("first_id")
    )
    offsets = materialize(
        partition_stats.selectExpr(
            "_range", "sum(size) OVER (ORDER BY _range) - size - first_id AS _shift"
        )
    )
    return (
        partitioned.join(broadcast_if_small(offsets), "_range")
        .withColumn(index_column, F.expr("_id + _shift"))
        .drop("_range", "_id", "_shift")
    )


def repeat_rows(df: DataFrame, count_column: str, chunk: int = 100_000) -> DataFrame:
    """Replicate each row of a file-backed DataFrame by its positive count in `count_column`, then drop that column.

    Counts up to `chunk` are exploded without a shuffle. Larger counts are split into chunks and repartitioned first.
    """
    unchunked = df.filter(F.col(count_column) <= chunk).withColumn("_done", F.lit(0))
    chunked = df.filter(F.col(count_column) > chunk).withColumn(
        "_done", F.expr(f"explode(sequence(0L, {count_column} - 1, {chunk}L))")
    )
    return (
        unchunked.union(
            chunked.repartition(df.sparkSession.sparkContext.defaultParallelism)
        )
        .withColumn(
            "_copy",
            F.expr(f"explode(sequence(1L, least({count_column} - _done, {chunk}L)))"),
        )
        .drop(count_column, "_done", "_copy")
    )
