from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flagfall.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.builders import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    uses_python_udf,
    with_conflicting_columns,
)


def assert_contiguous_positions(assignments: list[tuple]) -> None:
    positions_by_shard = defaultdict(list)
    for shard, position in assignments:
        positions_by_shard[shard].append(position)
    assert all(
        positions == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_shard_sizes_follow_weights_and_resharding_minimises_movement(spark):
    weight_sets = [[1, 2, 5], [1, 2, 5, 2], [1, 0, 5], [3, 2, 5]]
    assignments = (
        spark.range(20_000)
        .select(*(rendezvous_shard("id", weights) for weights in weight_sets))
        .collect()
    )
    for column, weights in enumerate(weight_sets):
        counts = Counter(row[column] for row in assignments)
        fractions = [counts[shard] / len(assignments) for shard in range(len(weights))]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.012
        )
    for original, scaled_out, drained, upweighted in assignments:
        assert (
            scaled_out in (original, 3)
            and upweighted in (original, 0)
            and (drained == original or original == 1)
        )


def test_positions_are_contiguous_and_independent_of_partitioning(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *((n, "same") for n in range(10, 300))]
    rows += [(3, "again"), (None, "a"), (None, "b")] * 2
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    assigned = assign_shards(docs, 5)
    columns = ("doc_id", "text", "shard", "slot", "cell")
    assert collect_rows(assigned, *columns) == collect_rows(
        assign_shards(docs.repartition(7), 5), *columns
    )
    assert collect_rows(assigned, "doc_id", "text") == collect_rows(
        docs, "doc_id", "text"
    )
    assert assigned.filter(
        F.col("shard") != rendezvous_shard(F.col("doc_id").cast("int"), 5)
    ).isEmpty()
    assert_contiguous_positions(collect_rows(assigned, "shard", "slot"))
    assert not uses_python_udf(assigned)


def test_hot_key_is_numbered_across_multiple_partitions(
    spark, configure, nothing_is_small
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assigned = assign_shards(
        spark.range(3000).selectExpr("if(id < 1000, 0, id) AS doc_id"),
        3,
        max_cell_rows=50,
    )
    assert_contiguous_positions(collect_rows(assigned, "shard", "slot"))
    hot_rows = (
        assigned.withColumn("task", F.spark_partition_id())
        .filter("doc_id = 0")
        .collect()
    )
    assert (
        len(hot_rows) == 1000
        and len({row.shard for row in hot_rows}) == 1
        and len({row.task for row in hot_rows}) > 1
    )


def test_write_shards_round_trip(spark, tmp_path):
    assigned = assign_shards(make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), 2)
    write_shards(assigned, str(tmp_path / "shards"))
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "shards")), *assigned.columns
    ) == collect_rows(assigned)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 24).collect() == []


@pytest.mark.parametrize("shards", [0, [], [0, 0], [1, -1], [1, float("nan")]])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard("doc_id", shards)
