"""Build training shards from raw documents: quality filtering, deduplication, decontamination, mixing and sharding.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every stage except the last
preserves its input columns, regardless of their names. All stages accept empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flagfall.llm.decontamination import drop_contaminated
from flagfall.llm.mixing import cycled_weights, mix_sources
from flagfall.llm.quality_rules import QualityRules
from flagfall.llm.queries import (
    BENCHMARK_WINDOW,
    MAX_COPIES,
    SHARDS,
    SIMHASH_DISTANCE,
    SIMHASH_SHINGLE,
    SOURCE_WEIGHTS,
)
from flagfall.llm.sharding import assign_shards, write_shards
from flagfall.llm.simhash import drop_near_duplicates
from flagfall.session import build_session
from flagfall.sources.tables import read_table_as_stored
from flagfall.sources.workspace import drop_materialized, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or do not tokenise like prose. Null and empty texts count as short."""
    return QualityRules().filter(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping the row with the smallest id in each cluster (nulls last)."""
    return drop_near_duplicates(docs, SIMHASH_SHINGLE, SIMHASH_DISTANCE)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item, including their duplicates. Null and empty texts never match."""
    return drop_contaminated(
        docs, read_table_as_stored(spark, sf_dir, "benchmark"), BENCHMARK_WINDOW
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Texts without words are dropped."""
    return mix_sources(
        docs, cycled_weights(docs, SOURCE_WEIGHTS), max_copies=MAX_COPIES
    )


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and `slot`. Rows with the same id, including null, get distinct slots in one shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`.

    Each stage's output is materialized as Parquet in the shared directory and dropped once the next one is written.
    """
    docs = read_table_as_stored(spark, sf_dir, "documents")
    materialized = []
    for _, stage in STAGES:
        with scratch_scope() as materialize_output:
            docs = materialize_output(stage(spark, docs, sf_dir))
        drop_materialized(*materialized)
        materialized = [docs]
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into training shards."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds the Parquet tables documents and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new folder that gets one subfolder per shard"
    )
    args = parser.parse_args(argv)
    write_shards(run(build_session("corpus pipeline"), args.data), args.output)


if __name__ == "__main__":
    main()
