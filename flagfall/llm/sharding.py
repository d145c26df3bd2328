"""Weighted shard assignment that minimizes data movement when the shards change.

Uses rendezvous hashing (Thaler and Ravishankar, 1998) with logarithmic weights: each key is scored against every
shard and assigned to the highest-scoring one. A score depends only on the key and the shard's index and weight, so
adding a shard or raising its weight only moves records into it, and zeroing its weight only moves records out of it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.columns import ColumnOrName, as_column
from flagfall.llm.expressions import let, uniform_draw
from flagfall.llm.rows import pack_rows, unpack_rows
from flagfall.operators.joins import broadcast_if_small
from flagfall.sources.workspace import materialize

# Approximate total number of cells (hash buckets). Slots are numbered per cell so no task handles a whole shard.
_NUM_CELLS = 2**16
_CELL_KEY = ("shard", "cell", "part")


def rendezvous_shard(
    key: ColumnOrName, shards: int | Sequence[float], seed: int = 0
) -> Column:
    """Return the shard index for `key`, given a number of equally weighted shards or a weight per shard.

    Keys are compared as strings, and null is a valid key.
    """
    weights = F.array(*map(F.lit, _shard_weights(shards)))

    def select_shard(key_hash: Column) -> Column:
        def score_shard(weight: Column, shard: Column) -> Column:
            return F.struct(
                (weight / -F.log(uniform_draw(key_hash, shard))).alias("bid"),
                shard.alias("shard"),
            )

        return F.array_max(F.transform(weights, score_shard))["shard"]

    return let(F.xxhash64(F.lit(seed), as_column(key).cast("string")), select_shard)


def assign_shards(
    records: DataFrame,
    shards: int | Sequence[float],
    key: ColumnOrName = "doc_id",
    seed: int = 0,
    max_cell_rows: int = 2_000_000,
) -> DataFrame:
    """Add each record's `shard` and its `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key, giving a reproducible pseudorandom order. Records with the same key,
    including null, share a shard and get distinct slots, with ties broken by content. Identical texts with different
    keys are assigned independently. Cells with more than `max_cell_rows` records, e.g. from a hot key, are salted
    and numbered in parts, so their slots depend on input order.
    """
    order = uniform_draw(as_column(key).cast("string"), F.lit(seed))
    cell = F.floor(order * math.ceil(_NUM_CELLS / len(_shard_weights(shards))))
    sharded = pack_rows(
        records,
        rendezvous_shard(key, shards, seed).alias("shard"),
        order.alias("order"),
        cell.alias("cell"),
    )
    sharded = sharded.withColumn("part", F.lit(0))
    cell_counts = _count_cells(sharded)
    if not cell_counts.filter(F.col("count") > max_cell_rows).isEmpty():
        # Salts are nondeterministic across task retries, so materialize them before counting.
        salt = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()),
            F.ceil(F.col("count") / max_cell_rows),
        )
        with_counts = sharded.join(broadcast_if_small(cell_counts), list(_CELL_KEY))
        sharded = materialize(
            with_counts.withColumn("part", salt).drop("count", "first_slot")
        )
        cell_counts = _count_cells(sharded)
    cell_window = Window.partitionBy(*_CELL_KEY).orderBy(
        "order", F.xxhash64(F.col("row").cast("string"))
    )
    return unpack_rows(
        sharded.join(broadcast_if_small(cell_counts), list(_CELL_KEY), "left"),
        shard=F.col("shard"),
        slot=F.col("first_slot") + F.row_number().over(cell_window) - 1,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `assign_shards` output as a new Parquet table, partitioned by shard with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _shard_weights(shards: int | Sequence[float]) -> list[float]:
    weights = (
        [1.0] * shards
        if isinstance(shards, int)
        else [float(weight) for weight in shards]
    )
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "Shard weights must be finite and not negative, and at least one must be positive"
        )
    return weights


def _count_cells(sharded: DataFrame) -> DataFrame:
    first_slot = F.sum("count").over(
        Window.partitionBy("shard").orderBy("cell", "part")
    ) - F.col("count")
    return materialize(
        sharded.groupBy(*_CELL_KEY).count().withColumn("first_slot", first_slot)
    )
