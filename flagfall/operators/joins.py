"""Join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.columns import quoted

MAX_BROADCAST_BYTES = 10 * 1024 * 1024
# Higher threshold for tables with one row per file (a few million files), to avoid shuffling all rows of those files.
MAX_FILE_LIST_BYTES = 64 * 1024 * 1024

_SALTS = 4096
_FILTER_BLOCK_BITS = 20


def is_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether a file-backed DataFrame's estimated size is within the broadcast threshold."""
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= max_bytes
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a file-backed DataFrame if it is within the broadcast threshold.

    Larger tables fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(df) if is_small(df, max_bytes) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping only the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def join_skew_safe(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed `rows` to a file-backed `lookup` table using null-safe equality.

    A small lookup table is broadcast. Otherwise `rows` is salted with a hash of the `salt_by` columns, and lookup
    rows are replicated only for the salt values that occur with their key.
    """
    if is_small(lookup):
        return join_null_safe(rows, F.broadcast(lookup), keys, how)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*salt_by), F.lit(_SALTS)))
    salted_lookup = join_null_safe(
        salted.select(*keys, "_salt").distinct(), lookup, keys
    )
    return join_null_safe(salted, salted_lookup, [*keys, "_salt"], how).drop("_salt")


def possible_matches(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `rows` whose keys may be in `others`, using a broadcast Bloom filter to avoid shuffling `rows`.

    The filter has at most 2^20 blocks. It gives no false negatives, and about 7% false positives at ten million keys.
    """
    return _join_bloom_filter(rows, others, keys, "semi")


def certain_misses(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `rows` rejected by the Bloom filter, the exact complement of `possible_matches`."""
    return _join_bloom_filter(rows, others, keys, "anti")


def _join_bloom_filter(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    block_index = F.expr(f"shiftrightunsigned({key_hash}, {64 - _FILTER_BLOCK_BITS})")
    bitmask = F.expr(
        f"shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(shiftright({key_hash}, 6) & 63))"
    )
    bloom_filter = others.groupBy(block_index.alias("_block")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (block_index == F.col("_block")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)
