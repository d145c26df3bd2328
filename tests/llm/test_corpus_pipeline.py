from collections import Counter

import pytest

import corpus_pipeline
from flagfall.sources.tables import table_path
from flagfall.sources.workspace import materialize
from tests.builders import make_df, collect_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_prose(1000, 15)
CLEAN_DOCS = [(n, generate_prose(n), "en", ["a", "b", None][n % 3]) for n in range(60)]
LOW_QUALITY_DOCS = [
    *enumerate([*EDGE_CASE_TEXTS, " | ".join(generate_prose(70).split())], 100)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (200, generate_prose(1).replace(" ", "  ")),
    (None, generate_prose(2)),
]
CONTAMINATED_DOCS = [
    (300, f"{generate_prose(71)} {BENCHMARK_ITEM} {generate_prose(72)}")
]


def write_data_folder(spark, data_dir, rows) -> str:
    with_conflicting_columns(make_documents_df(spark, rows)).write.parquet(
        table_path(data_dir, "documents")
    )
    make_df(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string").write.parquet(
        table_path(data_dir, "benchmark")
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    data_dir = write_data_folder(
        spark,
        tmp_path,
        CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
    )
    tables = [spark.read.parquet(table_path(data_dir, "documents"))]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], data_dir)))
    _, filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(collect_values(table, "doc_id")) for table in tables
    )
    for id_counts, expected_rows in (
        (filtered, CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS),
        (deduplicated, CLEAN_DOCS + CONTAMINATED_DOCS),
        (decontaminated, CLEAN_DOCS),
    ):
        assert id_counts == Counter(row[0] for row in expected_rows)
    by_source = Counter(doc_id % 3 for doc_id in mixed.elements())
    assert [by_source[source] for source in range(3)] == pytest.approx(
        [37.5, 15, 7.5], abs=0.5
    )
    assert sharded == mixed
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    assert tables[-1].dtypes[-2:] == [("shard", "int"), ("slot", "bigint")]


def test_pipeline_completes_when_all_documents_are_filtered_out(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(spark, tmp_path, LOW_QUALITY_DOCS)
        ).collect()
        == []
    )


def test_cli_writes_output_partitioned_by_shard(spark, tmp_path):
    corpus_pipeline.main(
        [
            "--data",
            write_data_folder(spark, tmp_path, CLEAN_DOCS + CONTAMINATED_DOCS),
            "--output",
            f"{tmp_path}/shards",
        ]
    )
    shards = spark.read.parquet(f"{tmp_path}/shards")
    assert set(collect_values(shards, "text")) <= {row[1] for row in CLEAN_DOCS}
    assert (
        len(list(tmp_path.glob("shards/shard=*")))
        == shards.filter("slot = 0").count()
        > 12
    )
