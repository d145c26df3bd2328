"""Exact quantiles for groups of any size.

Spark's built-in exact percentiles collect all distinct values of a group in one task. This module instead aggregates
value counts into a histogram and uses cumulative counts to find the bucket containing each target rank. In case of
skew, that bucket is split into sub-buckets between its minimum and maximum. Only the distinct values in the
sub-bucket containing the target rank are sorted.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.fences import NARROW_FENCES, FenceRule, quantile_position
from flagfall.functions.numbers import signed_log
from flagfall.operators.joins import join_null_safe

# Bucket width relative to the values in the bucket. It affects performance only, never the result: narrow buckets
# suit a few very large groups, and wide buckets keep the histogram small when there are many groups.
NARROW_BUCKET_WIDTH = 0.001
WIDE_BUCKET_WIDTH = 0.1
_SPLITS_PER_BUCKET = 1024


def bucket_index(column: str, bucket_width: float = NARROW_BUCKET_WIDTH) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in the column value."""
    return F.floor(signed_log(F.nanvl(column, F.lit(math.inf))) / bucket_width)


def quantiles_of_counts(
    counts: DataFrame,
    column: str,
    fractions: Mapping[str, float],
    by: Sequence[str] = (),
    bucket_width: float = NARROW_BUCKET_WIDTH,
) -> DataFrame:
    """Compute `exact_quantiles` from a frequency table with one row, and its `count`, per group and non-null value."""
    ranks = {
        name: quantile_position("_total", fraction)
        for name, fraction in fractions.items()
    }
    bucketed = counts.select(
        *by, column, "count", bucket_index(column, bucket_width).alias("_band")
    )
    has_target_rank = reduce(
        or_,
        (
            (rank - F.col("_before")).between(1, F.col("_size"))
            for rank in ranks.values()
        ),
    )

    def count_preceding(partition_by: Sequence[str], order_by: str) -> Column:
        return F.sum("_size").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - F.col("_size")

    value = F.col(column).cast("double")
    target_buckets = (
        bucketed.groupBy(*by, "_band")
        .agg(
            F.sum("count").alias("_size"),
            F.min(value).alias("_least"),
            F.max(value).alias("_most"),
        )
        .withColumns(
            {
                "_before": count_preceding(by, "_band"),
                "_total": F.sum("_size").over(Window.partitionBy(*by)),
            }
        )
        .filter(has_target_rank)
    )
    sub_bucket = F.floor(
        F.try_divide(value - F.col("_least"), F.col("_most") - F.col("_least"))
        * _SPLITS_PER_BUCKET
    )
    candidates = join_null_safe(bucketed, target_buckets, [*by, "_band"]).withColumn(
        "_part", sub_bucket
    )
    target_sub_buckets = (
        candidates.groupBy(*by, "_band", "_part", "_before")
        .agg(F.sum("count").alias("_size"), F.max("_total").alias("_total"))
        .withColumn(
            "_before", F.col("_before") + count_preceding([*by, "_band"], "_part")
        )
        .filter(has_target_rank)
    )
    sub_bucket_keys = [*by, "_band", "_part"]
    cumulative_count = F.col("_before") + F.sum("count").over(
        Window.partitionBy(*sub_bucket_keys).orderBy(column)
    )
    return (
        join_null_safe(
            candidates.select(*sub_bucket_keys, column, "count"),
            target_sub_buckets,
            sub_bucket_keys,
        )
        .withColumn("_reached", cumulative_count)
        .groupBy(*by)
        .agg(
            F.zeroifnull(F.max("_total")).alias("count"),
            *(
                F.min(F.when(F.col("_reached") >= rank, F.col(column))).alias(name)
                for name, rank in ranks.items()
            ),
        )
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    fractions: Mapping[str, float],
    by: Sequence[str] = (),
    bucket_width: float = NARROW_BUCKET_WIDTH,
) -> DataFrame:
    """Return each group's non-null `count` and, for each named fraction, the value at rank `ceil(fraction * count)`."""
    counts = df.filter(F.isnotnull(column)).groupBy(*by, column).count()
    return quantiles_of_counts(counts, column, fractions, by, bucket_width)


def quantile_fences(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    rule: FenceRule = NARROW_FENCES,
    bucket_width: float = NARROW_BUCKET_WIDTH,
) -> DataFrame:
    """Return (count, q_lo, q_hi, lower_bound, upper_bound) per group. Empty ungrouped input gives one row of null bounds."""
    return exact_quantiles(df, column, rule.fractions, by, bucket_width).withColumns(
        rule.bounds()
    )
