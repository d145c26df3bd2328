import random
import re
import time
import tracemalloc
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from flagfall.llm import kneser_ney
from flagfall.llm.kneser_ney import KneserNey, count_ngrams
from flagfall.llm.queries import toxicity_scores
from flagfall.llm.toxicity import fit_toxicity
from flagfall.llm.training import sample_labels
from flagfall.llm.words import _slices
from tests.builders import make_df, collect_rows
from tests.costs import measured
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

# Made-up insults to inject into synthetic texts.
INSULTS = ["grobnik", "snarfle", "dulwit"]


def make_toxic_text(seed: int, n_words: int = 120) -> str:
    rng = random.Random(seed)
    tokens = generate_prose(seed, n_words).split(" ")
    for _ in range(n_words // 40):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id bigint, label int")


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else generate_prose(n)) for n in range(400)
    ]
    # Near-duplicates of one toxic text with a rare, harmless word make up a third of the training examples.
    rows += [
        (n, f"{make_toxic_text(0)} the zeppelin {n}") for n in range(1000, 1750, 5)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows if not 300 <= n < 400]
    rows += [rows[0], (None, "x"), (2000, None)]
    return make_documents_df(spark, rows), make_labels_df(
        spark, [*labels, (2000, 0), (1, None)]
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity(*corpus)


def test_classifies_held_out_texts(corpus, model):
    scored = model.score(corpus[0].filter("doc_id BETWEEN 300 AND 399")).collect()
    assert all((row.score >= 0.7) == (row.doc_id % 5 == 0) for row in scored)
    assert all(
        row.ordinary_log_likelihood <= row.toxic_log_likelihood < 0 for row in scored
    )


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    toxic_suffix_text = f"{generate_prose(1, 20_000)} {' '.join(INSULTS * 400)}"
    rows = [
        (None, text)
        for text in [
            *EDGE_CASE_TEXTS,
            toxic_suffix_text,
            toxic_suffix_text,
            generate_prose(500) + " zeppelin" * 3,
        ]
    ]
    scored = model.score(with_conflicting_columns(make_documents_df(spark, rows)))
    scores = [row.score for row in scored.collect()]
    assert max(scores[:-3] + scores[-1:]) < 0.3 and scores[-3] == scores[-2] > 0.7
    assert scores[0] == scores[1] == min(scores)
    assert scored.columns.count("score") == 1 and collect_rows(
        scored.select("row").distinct()
    ) == [("theirs",)]


def fit_reference_kneser_ney(texts_by_class: list[list[str]]):
    """Return a `probability(label, context, word)` function that implements the Kneser-Ney definition directly."""
    bigrams = [
        Counter(pair for text in texts for pair in set(pairwise(["", *text.split()])))
        for texts in texts_by_class
    ]
    words = [Counter(word for _, word in counts) for counts in bigrams]
    stems = [Counter(word[:4] for word in counts) for counts in words]
    shared = Counter(stem for counts in stems for stem in counts)

    def probability(label: int, context: str, word: str) -> float:
        stem = word[:4]
        successor_counts = [
            n for (first, _), n in bigrams[label].items() if first == context
        ]
        p_shared = (shared[stem] + 1) / (shared.total() + len(shared) + 1)
        p_stem = (
            max(stems[label][stem] - 1, 0) + (len(stems[label]) + 1) * p_shared
        ) / (stems[label].total() + 1)
        p_stem /= stems[0][stem] + stems[1][stem] + 1
        p_word = (max(words[label][word] - 1, 0) + (len(words[label]) + 1) * p_stem) / (
            words[label].total() + 1
        )
        backoff_mass = sum(min(n, 2) for n in successor_counts) + 1000
        return (max(bigrams[label][context, word] - 2, 0) + backoff_mass * p_word) / (
            sum(successor_counts) + 1000
        )

    return probability


def test_likelihoods_match_reference_kneser_ney(spark):
    texts = [
        " ".join(re.findall(r"\w+", make_toxic_text(n) if n % 2 else generate_prose(n)))
        for n in range(42)
    ]
    probability = fit_reference_kneser_ney([texts[:40:2], texts[1:40:2]])
    unseen = f"{texts[41]} grobniks étrange"
    docs = make_documents_df(
        spark,
        [*enumerate(texts), *[(1, texts[1]), (100, texts[2])] * 3, (103, texts[3])],
    )
    labels = make_labels_df(spark, [(n, n % 2) for n in [*range(40), 5, 100, 103]])
    # Each labelled text is counted once, regardless of duplicates or the calibration sample size.
    model = fit_toxicity(docs, labels, max_per_label=3)
    (row,) = model.score(make_documents_df(spark, [(1, unseen)])).collect()
    non_toxic, toxic = np.log(
        [
            [probability(label, *pair) for pair in pairwise(["", *unseen.split()])]
            for label in (0, 1)
        ]
    )
    expected = [
        log_probs.sum() / (len(log_probs) + 10)
        for log_probs in (non_toxic, np.maximum(non_toxic, toxic - 2))
    ]
    assert [row.ordinary_log_likelihood, row.toxic_log_likelihood] == pytest.approx(
        expected, rel=1e-4
    )


def test_bigram_context_word_and_stem_keys_do_not_collide(spark):
    words = [f"{n:04x}" for n in range(10_000)]
    counts = count_ngrams(
        make_documents_df(spark, enumerate([" ".join(words)] * 3)), {"all": F.lit(True)}
    )
    assert collect_rows(counts.groupBy("level").count()) == [
        (level, len(words)) for level in range(4)
    ]


def test_join_fallback_above_broadcast_limit_preserves_scores(
    spark, corpus, model, nothing_is_small
):
    join_model = fit_toxicity(*corpus, max_broadcast_bytes=2400)
    broadcast_tables, _ = join_model.models.broadcast.value
    assert (
        0
        < sum(keys.nbytes + counts[:-1].nbytes for keys, counts in broadcast_tables)
        <= 2400
    )
    assert join_model.models.has_rare_entries and not model.models.has_rare_entries

    rows = [
        *enumerate([generate_prose(900), make_toxic_text(901), *EDGE_CASE_TEXTS]),
        *[(None, make_toxic_text(902))] * 2,
        (None, generate_prose(903)),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    columns = ("score", "ordinary_log_likelihood", "toxic_log_likelihood")
    expected, actual = (
        np.array(
            classifier.score(docs)
            .orderBy(F.asc_nulls_last("doc_id"), "text")
            .select(*columns)
            .collect()
        )
        for classifier in (model, join_model)
    )
    assert actual.shape == (len(rows), 3) and actual == pytest.approx(
        expected, rel=1e-6
    )
    assert actual[0, 0] < 0.3 and actual[1, 0] > 0.7


def test_multi_pass_counting_matches_single_pass_and_cleans_up_shuffle_files(
    spark, corpus, request
):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    classes = {"all": F.lit(True), "even": F.expr("doc_id % 2 <=> 0")}
    single_pass = collect_rows(count_ngrams(corpus[0], classes))
    request.getfixturevalue("nothing_is_small")
    existing_files = list_shuffle_files()
    multi_pass = count_ngrams(corpus[0], classes)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert collect_rows(multi_pass) == single_pass


def test_dictionary_encoding_reduces_shuffle_size_and_preserves_counts(
    spark, tmp_path, request
):
    def count_and_measure(name):
        with measured(spark, tmp_path / name) as metrics:
            counts = count_ngrams(docs, {"all": F.lit(True)})
        return collect_rows(counts), metrics.shuffled_bytes

    rng = random.Random(0)
    words = [f"word{n}" for n in range(1000)]
    docs = make_documents_df(
        spark, [(n, " ".join(rng.choices(words, k=1000))) for n in range(200)]
    )
    plain_counts, plain_bytes = count_and_measure("plain")
    request.getfixturevalue("nothing_is_small")
    encoded_counts, encoded_bytes = count_and_measure("coded")
    assert encoded_counts == plain_counts
    assert encoded_bytes < 0.8 * plain_bytes


@pytest.mark.parametrize(
    "texts",
    [[], [None, ""], [*EDGE_CASE_TEXTS, generate_prose(1), generate_prose(2)] * 3],
    ids=["none", "blank", "odd"],
)
def test_partial_dictionary_encoding_preserves_edge_case_counts(
    spark, request, monkeypatch, texts
):
    docs = make_documents_df(
        spark, [(n % 2 or None, text) for n, text in enumerate(texts)]
    )
    classes = {"all": F.lit(True)}
    plain_counts = collect_rows(count_ngrams(docs, classes))
    request.getfixturevalue("nothing_is_small")
    monkeypatch.setattr(kneser_ney, "_MAX_CODES", 20)
    assert collect_rows(count_ngrams(docs, classes)) == plain_counts


def test_unresolved_words_are_materialized_in_batches(spark, corpus, monkeypatch):
    def spy_materialize(df, materialize=kneser_ney.materialize):
        materialized = materialize(df)
        if "unsettled" in materialized.columns:
            batch_sizes.append(materialized.select(F.explode("unsettled")).count())
        return materialized

    def sum_probabilities(max_broadcast_bytes: int) -> np.ndarray:
        totals = KneserNey(counts, ["all"], max_broadcast_bytes).sum_words(
            docs, total=lambda probs: probs[0]
        )
        return np.array(collect_rows(totals.select("row.doc_id", "n_words", "total")))

    docs = corpus[0].filter("doc_id < 400")
    batch_sizes = []
    counts = count_ngrams(docs, {"all": F.lit(True)})
    expected = sum_probabilities(10**9)
    monkeypatch.setattr(kneser_ney, "materialize", spy_materialize)
    monkeypatch.setattr(kneser_ney, "_WORDS_PER_PASS", expected[:, 1].sum() / 3)
    assert sum_probabilities(0) == pytest.approx(expected, rel=1e-9)
    assert sum(batch_sizes) == expected[:, 1].sum() and max(batch_sizes) < 0.7 * sum(
        batch_sizes
    )


def test_worker_memory_overhead_is_small_relative_to_broadcast_counts(
    spark, monkeypatch
):
    def spy_map_texts(prepare, fields, map_texts=kneser_ney.map_texts):
        batch_fns.append(prepare())
        return map_texts(prepare, fields)

    batch_fns = []
    text = " ".join(f"{n:05x}" for n in range(50_000))
    counts = count_ngrams(
        make_documents_df(spark, enumerate([text] * 3)), {"all": F.lit(True)}
    )
    models = KneserNey(counts, ["all"], 10**9)
    monkeypatch.setattr(kneser_ney, "map_texts", spy_map_texts)
    models.sum_words(make_documents_df(spark, []), total=lambda probs: probs[0])
    tracemalloc.start()
    try:
        _, (seen, unseen), *_ = batch_fns[0](
            [b"00000 00001 00002", b"never seen before"]
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    broadcast_tables, _ = models.broadcast.value
    assert seen > unseen > 0
    assert (
        peak_bytes
        < sum(keys.nbytes + rows.nbytes for keys, rows in broadcast_tables) / 4
    )


@pytest.mark.parametrize("joined", [False, True])
def test_arrow_batch_size_is_bounded_for_long_texts(
    spark, tmp_path, monkeypatch, configure, joined
):
    def spy_slices(
        batch, slice_bytes, original_slices=_slices, log_path=str(tmp_path / "batches")
    ):
        with open(log_path, "a") as file:
            file.write(f"{batch.nbytes}\n")
        return original_slices(batch, slice_bytes)

    docs = make_documents_df(
        spark,
        [(n, make_toxic_text(n) if n % 2 else generate_prose(n)) for n in range(240)],
    ).coalesce(1)
    docs.withColumn("text", F.rpad("text", 100_000, " ")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS label")
    labels.toDF("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr("flagfall.llm.words._slices", spy_slices)
    configure("spark.sql.execution.arrow.maxBytesPerBatch", "64m")

    if joined:
        scored = fit_toxicity(docs, labels, max_broadcast_bytes=0).score(docs)
    else:
        scored = toxicity_scores(spark, str(tmp_path))
    assert collect_rows(scored.select("doc_id", F.col("score").between(0, 1))) == [
        (n, True) for n in range(240)
    ]
    assert max(map(int, (tmp_path / "batches").read_text().split())) < 2_500_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "64m"


def test_sample_labels_caps_and_reweights_each_class(spark):
    labels = spark.range(1000).select(
        F.col("id").alias("doc_id"), (F.col("id") < 20).alias("label")
    )
    assert collect_rows(
        sample_labels(labels, 49).groupBy("label", "weight").count()
    ) == [(0, 20, 49), (1, 1, 20)]


def test_handles_empty_labels_and_documents(spark):
    model = fit_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))
    assert collect_rows(
        model.score(make_documents_df(spark, [(1, "any text")])), "score"
    ) == [(0.5,)]
    assert model.score(make_documents_df(spark, [])).collect() == []
