import random
import re

from flagfall.llm import decontamination, sieve
from flagfall.llm.decontamination import drop_contaminated, find_contamination
from flagfall.sources.workspace import materialize
from tests.builders import make_df, sort_rows, collect_rows
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

QUESTION = "What is the capital of the country that lies north of Spain?"


def make_benchmark_df(spark, items):
    return make_df(spark, items, "item_id bigint, text string")


def brute_force_reference(
    rows: list[tuple], items: list[tuple], window: int
) -> list[tuple]:
    def tokenize(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
            )
        )

    item_ids_by_window = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(1, len(words) - window + 1)):
            item_ids_by_window.setdefault(words[start : start + window], set()).add(
                item_id
            )
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for start in range(len(words)):
            for stop in range(start + 1, min(start + window, len(words)) + 1):
                if words[start:stop] in item_ids_by_window:
                    matched_positions.update(range(start, stop))
                    matched_item_ids |= item_ids_by_window[words[start:stop]]
        results.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return sort_rows(results)


def test_drops_documents_with_ten_word_overlap_but_not_nine(spark):
    rows = [
        (1, "Quiz: THE capital -- of the country,\nthat lies north of spain!"),
        (2, "capital of the country that lies north of Spain"),
        (3, "the capital of the country that lies south of Spain"),
        (3, QUESTION),
        (None, QUESTION),
        (None, None),
        (4, "What is the capital of"),
        (5, "the country that lies north of Spain"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows * 2))
    decontaminated = drop_contaminated(docs, make_benchmark_df(spark, [(7, QUESTION)]))
    assert decontaminated.dtypes == docs.dtypes
    assert collect_rows(decontaminated, "doc_id", "text") == sort_rows(
        [rows[1], rows[2], *rows[5:]] * 2
    )


def test_dense_overlaps_and_edge_cases_match_brute_force_despite_prefilter_false_positives(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(sieve, "_BLOCK_BITS", 1)
    rng = random.Random(3)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "B", "é", "É", "7"]) + rng.choice(" _\n")
            for _ in range(n_words)
        )

    items = [
        (n, generate_text(n_words))
        for n, n_words in enumerate([2, 3, 4, 5, 5, 6, 9, 14, 30])
    ]
    items += [
        (20, "one"),
        (21, None),
        (22, "?!"),
        (23, items[4][1]),
        items[5],
        (None, generate_text(4)),
    ]
    rows = [(n, generate_text(rng.randint(0, 90))) for n in range(150)] + [
        *enumerate(EDGE_CASE_TEXTS, 200)
    ]
    rows += [
        rows[1],
        (2, items[7][1]),
        (None, items[8][1]),
        (300, f"{generate_prose(0, 60_000)} {items[6][1]}"),
    ]
    contamination = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), window=5
    )
    assert collect_rows(
        contamination, "doc_id", "n_words", "hit_words", "item_ids"
    ) == brute_force_reference(rows, items, 5)


def test_window_prefix_is_its_rarest_shingle(spark):
    docs = make_documents_df(spark, enumerate(["a b c", "a b c d", "d e", "d e"]))
    shingles = decontamination._passage_shingles(
        decontamination._benchmark_windows(
            make_benchmark_df(spark, [(1, "a b c d e")]), 5
        ),
        2,
    )
    prefixes = decontamination._rarest_shingles(materialize(shingles), docs, [2])
    assert collect_rows(prefixes, "shingle", "offset") == [(b"c d", 2)]


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, QUESTION)])
        ).collect()
        == []
    )
    contamination = find_contamination(
        make_documents_df(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
    )
    assert collect_rows(contamination, "n_words", "hit_words", "item_ids") == [
        (12, [], [])
    ]


def test_detects_overlap_at_end_of_very_long_benchmark_item(spark):
    item = f"{generate_prose(5, 100_000)} {QUESTION}"
    contamination = find_contamination(
        make_documents_df(spark, [(1, f"Quiz: {QUESTION}")]),
        make_benchmark_df(spark, [(7, item)]),
    )
    assert collect_rows(contamination, "hit_words", "item_ids") == [
        (list(range(1, 13)), [7])
    ]
