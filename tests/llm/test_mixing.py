import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from flagfall.llm import mixing
from flagfall.llm.expressions import uniform_draw
from flagfall.llm.mixing import allocate_copies, cycled_weights, mix_sources
from tests.builders import make_df, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    uses_python_udf,
    with_conflicting_columns,
)


def make_weights_df(spark, **weights):
    return make_df(spark, weights.items(), "source string, weight double")


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = make_documents_df(
        spark,
        [(0, "", "en", source) for source in ["b", None, "😀", "B", "\uffff", "b"]],
    )
    assert dict(cycled_weights(docs, [5, 2, 1]).collect()) == {
        "B": 5,
        "b": 2,
        "\uffff": 1,
        "😀": 5,
        None: 2,
    }


def test_small_source_shortfall_is_redistributed(spark):
    sizes = {"tiny": 10, "small": 100, "large": 890}
    docs = make_documents_df(
        spark,
        [
            (n, "word " * 10, "en", name)
            for name, size in sizes.items()
            for n in range(size // 10)
        ],
    )
    mixed = allocate_copies(docs, make_weights_df(spark, tiny=5, small=2, large=1))
    sampled_sizes = mixed.groupBy("source", "source_size", "target").agg(
        F.expr("sum(size * copies)")
    )
    assert collect_rows(sampled_sizes) == [
        ("large", 890, 670, 670),
        ("small", 100, 300, 300),
        ("tiny", 10, 30, 30),
    ]
    assert not uses_python_udf(mixed)


def test_documents_are_sampled_in_pareto_rank_order(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(mixing, "_BANDS", 8)
    rng = random.Random(2)
    rows = [
        (n, rng.choice("aab"), rng.randint(1, 400), rng.choice([1.0, 9.0]))
        for n in range(3000)
    ]
    docs = make_df(
        spark, rows, "doc_id bigint, source string, words bigint, merit double"
    )
    mixed = allocate_copies(
        docs,
        make_weights_df(spark, a=1, b=4),
        size=F.col("words"),
        importance=F.col("merit"),
    )
    by_source = defaultdict(list)
    for row in mixed.withColumn(
        "u", uniform_draw(F.lit(0), F.col("doc_id").cast("string"), "size")
    ).collect():
        by_source[row.source].append(row)
    for source_rows in by_source.values():
        full_epochs, remaining_budget = divmod(
            source_rows[0].target, source_rows[0].source_size
        )
        unsampled = sorted(source_rows, key=lambda row: row.u / (1 - row.u) / row.merit)
        for fit_fraction in (1, 1, 0.5):
            for row in [
                row for row in unsampled if row.size * fit_fraction <= remaining_budget
            ]:
                if row.size * fit_fraction > remaining_budget:
                    break
                unsampled.remove(row)
                remaining_budget -= row.size
        assert all(
            row.copies == full_epochs + (row not in unsampled) for row in source_rows
        )
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            <= 200
        )
        sample_counts = Counter(
            (row.merit, row.copies - full_epochs) for row in source_rows
        )
        assert (
            6
            < (sample_counts[9, 1] / sample_counts[9, 0])
            / (sample_counts[1, 1] / sample_counts[1, 0])
            < 13
        )


def test_splitting_oversized_bands_does_not_change_allocation(spark, monkeypatch):
    rng = random.Random(3)
    # Documents with null importance all fall in their source's last band, and the duplicate rows cannot be split.
    rows = [
        (n, "ab"[n % 2], rng.randint(1, 400), None if n % 4 == 1 else 1.0)
        for n in range(2000)
    ]
    rows += [(5000, "c", 7, 1.0)] * 1000 + [(5001, "c", 500, 1.0)] * 400
    docs = make_df(
        spark, rows, "doc_id bigint, source string, words bigint, merit double"
    )
    weights = make_weights_df(spark, a=5, b=3.5, c=1.5)
    column_kwargs = {"size": F.col("words"), "importance": F.col("merit")}
    expected = collect_rows(
        allocate_copies(docs, weights, **column_kwargs), "doc_id", "copies"
    )

    calls, original_sum_bands = [], mixing._sum_bands
    monkeypatch.setattr(
        mixing,
        "_sum_bands",
        lambda ranked: calls.append(ranked) or original_sum_bands(ranked),
    )
    assert (
        collect_rows(
            allocate_copies(docs, weights, **column_kwargs, max_sorted_rows=2),
            "doc_id",
            "copies",
        )
        == expected
    )
    assert len(calls) > len(mixing._SHARES_TO_FIT)


def test_small_source_reaches_target_despite_oversized_document(spark):
    rows = [
        (source * 100 + n, str(source), 10 if n else 1000)
        for source in range(20)
        for n in range(100)
    ]
    docs = make_df(spark, rows, "doc_id bigint, source string, words bigint")
    mixed = allocate_copies(docs, cycled_weights(docs, [5, 2, 1]), size=F.col("words"))
    sampled_sizes = (
        mixed.groupBy("source", "target").agg(F.expr("sum(size * copies)")).collect()
    )
    assert all(abs(n_words - target) <= 5 for _, target, n_words in sampled_sizes)


def test_mixes_edge_case_rows_and_preserves_columns(spark):
    rows = [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "a b", "en", None)
    ] * 2
    rows += [(n, "word " * 50, "en", "unweighted") for n in range(10, 20)]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    mixed = mix_sources(
        docs,
        make_df(
            spark, [(None, 1), (None, 1), ("absent", 9)], "source string, weight int"
        ),
    )
    assert mixed.dtypes == docs.dtypes
    assert Counter((row.doc_id, row.copies) for row in mixed.collect()) == {
        (4, "theirs"): 3,
        (5, "theirs"): 3,
        (6, "theirs"): 3,
        (None, "theirs"): 6,
    }


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert mix_sources(docs, cycled_weights(docs, [1])).collect() == []
