import random

import numpy as np

from flagfall.llm.quality_ranker import classify_quality, fit_ranker
from flagfall.llm.training import fit_logistic, sigmoid
from tests.builders import make_df, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)


def generate_corrupted_prose(seed: int, noise_rate: float) -> str:
    """Generate deliberately corrupted prose by appending symbols to each word with probability `noise_rate`."""
    rng = random.Random(seed)
    return " ".join(
        word + "###" * (rng.random() < noise_rate)
        for word in generate_prose(seed).split()
    )


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id bigint, label int")


def test_fit_logistic_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    differences = rng.normal(size=(20_000, 3))
    preferred = rng.random(len(differences)) < sigmoid(differences @ [2.0, -1.0, 0.0])
    ones = np.ones(len(preferred))
    weights = fit_logistic(
        np.where(preferred[:, None], differences, -differences), ones, ones, ridge=0.01
    )
    np.testing.assert_allclose(weights, [2, -1, 0], atol=0.08)


def test_ranker_trained_on_adjacent_quality_levels_orders_unseen_documents(spark):
    docs = make_documents_df(
        spark, [(n, generate_corrupted_prose(n, n % 4 / 3)) for n in range(240)]
    )
    pairs = [(n, n + 1) for n in range(200) if n % 4 < 3] + [
        (1, 0),
        (0, 1),
        (5, 5),
        (None, 3),
        (999, 3),
    ]
    ranker = fit_ranker(docs, make_df(spark, pairs, "better bigint, worse bigint"))
    strengths = np.array(
        collect_rows(ranker.rank(docs.filter("doc_id >= 200")), "doc_id", "strength")
    )[:, 1]
    assert (np.diff(strengths.reshape(-1, 4)) < 0).all()


def test_classify_quality_applies_score_threshold_or_reject_fraction(spark):
    rows = [(n, generate_corrupted_prose(n, n % 4 == 0)) for n in range(200)]
    docs = make_documents_df(spark, rows)
    labels = make_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(0, 100, 2)])
    scored = classify_quality(docs, labels, pass_mark=0.3).collect()
    assert sum(row.kept != (row.doc_id % 4 > 0) for row in scored) <= 1
    assert all(0 <= row.score <= 1 and row.kept == (row.score >= 0.3) for row in scored)
    assert (
        classify_quality(docs, labels, reject_share=0.6).filter("NOT kept").count()
        == 119
    )


def test_scores_all_edge_case_rows_and_identical_texts_score_equally(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(1),
                generate_corrupted_prose(2, 1),
                generate_prose(3, 50_000),
            ]
        ),
        (7, generate_prose(1)),
        (None, generate_prose(1)),
    ]
    labels = make_labels_df(
        spark, [(0, 1), (7, 1), (7, 1), (8, 0), (2, None), (None, 0), (99, 0)]
    )
    scored = collect_rows(
        classify_quality(
            with_conflicting_columns(make_documents_df(spark, rows)), labels
        ),
        "doc_id",
        "score",
    )
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score in scored)
    scores = dict(scored)
    assert scores[0] == scores[1] and scores[None] == scores[7] > scores[8]


def test_handles_single_class_labels_and_empty_input(spark):
    docs = make_documents_df(
        spark, enumerate([generate_prose(1), generate_corrupted_prose(2, 1)])
    )
    assert (
        collect_rows(
            classify_quality(docs, make_labels_df(spark, [(0, 1)])), "score", "kept"
        )
        == [(0.5, True)] * 2
    )
    assert (
        classify_quality(
            make_documents_df(spark, []), make_labels_df(spark, [])
        ).collect()
        == []
    )
