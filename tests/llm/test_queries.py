"""End-to-end tests for the built-in LLM queries, run against stored tables."""

import zlib

import pandas as pd
import pytest

from flagfall.llm import queries
from flagfall.llm.__main__ import QUERIES, main
from flagfall.plans.catalog import get_reference_sql
from flagfall.sources.tables import table_path
from tests.builders import make_df, sort_rows
from tests.llm.corpus import make_documents_df, with_conflicting_columns
from tests.sql_oracle import assert_matches_sql


def run_query_with_documents(query, spark, data_dir: str) -> pd.DataFrame:
    """Run the query, assert it returns one row per document, and join in each document's text and labels."""
    docs, labels = (
        pd.read_parquet(table_path(data_dir, name)) for name in ("documents", "labels")
    )
    result = query(spark, data_dir).toArrow().to_pandas()
    assert sorted(result.doc_id) == sorted(docs.doc_id)
    return result.merge(docs[["doc_id", "text"]]).merge(labels, how="left")


@pytest.mark.parametrize("query", [queries.line_dedup, queries.benchmark_contamination])
def test_query_matches_reference_sql(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), get_reference_sql(query), small_dir)


def test_sharding_reports_size_and_checksum_and_moves_rows_only_to_new_shard(
    spark, medium_dir
):
    result = run_query_with_documents(queries.rendezvous_shards, spark, medium_dir)
    assert list(result["size"]) == [len(text.encode()) + 8 for text in result.text]
    assert list(result.text_crc32) == [
        zlib.crc32(text.encode()) for text in result.text
    ]
    assert set(result.shard) == set(range(24))
    assert set(result.grown_shard[result.grown_shard != result.shard]) == {24}


def test_source_mix_is_within_half_a_document_of_each_target(spark, medium_dir):
    result = run_query_with_documents(queries.source_mix, spark, medium_dir)
    assert list(result["size"]) == [len(text.encode().split()) for text in result.text]
    source_stats = result.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(result["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
    assert (result.taken <= 3 * result["size"]).all()


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "least_recall"),
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.7),
        (queries.quality_scores, "quality", 5, 0, 0.97),
    ],
)
def test_classifiers_predict_held_out_labels(
    spark, medium_dir, query, label, folds, fold, least_recall
):
    result = run_query_with_documents(query, spark, medium_dir)
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in result.doc_id
    ]
    positive_rate = result[result.held_out].groupby(label).predicted.mean()
    assert positive_rate[1] >= least_recall and positive_rate[0] <= 0.03
    assert result.score.between(0, 1).all()


def test_quality_rules_keep_good_documents_and_reject_poor_ones(spark, medium_dir):
    result = run_query_with_documents(queries.quality_verdicts, spark, medium_dir)
    pass_rate = result[~result.base_failed].groupby("quality").kept.mean()
    assert pass_rate[1] >= 0.99 and pass_rate[0] <= 0.05


def test_pii_spans_have_correct_offsets(spark, medium_dir):
    result = run_query_with_documents(queries.personal_data, spark, medium_dir)
    for row in result.itertuples():
        spans = [span.split(":") for span in row.spans.split(",") if span]
        emails = [
            row.text[int(start) : int(end)]
            for pii_type, start, end in spans
            if pii_type == "email"
        ]
        assert len(emails) == row.n_email and all("@" in email for email in emails)
    assert result[["n_email", "n_ip", "n_card", "n_phone"]].any().all()


def test_cli_saves_query_result(spark, small_dir, tmp_path):
    main(["simhash_groups", "--data", small_dir, "--save", f"{tmp_path}/rows"])
    result = pd.read_parquet(f"{tmp_path}/rows").merge(
        pd.read_parquet(table_path(small_dir, "documents"))
    )
    assert result.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (result.groupby("text").component_id.nunique() == 1).all()
    assert (
        result.groupby("component_id").doc_id.transform("min") == result.component_id
    ).all()


@pytest.mark.parametrize("query", QUERIES.values(), ids=QUERIES)
def test_query_returns_all_rows_for_null_and_blank_input(spark, tmp_path, query):
    rows = [(1, None), (1, None), (None, ""), (2, " ", "xx", "")]
    tables = {
        "documents": make_documents_df(spark, rows),
        "labels": make_df(
            spark, [row[:1] for row in rows], "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": make_df(
            spark, [row[:2] for row in rows], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(table_path(tmp_path, name))
    actual = query(spark, str(tmp_path)).collect()
    assert sort_rows(row[:1] for row in actual) == sort_rows(row[:1] for row in rows)
    assert all(value is not None for row in actual for value in row[1:5])
