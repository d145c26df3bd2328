import os
import random
from collections import defaultdict

import pytest

from flagfall.llm.expressions import ASCII_WHITESPACE
from flagfall.llm.line_dedup import (
    LineIndex,
    _count_documents,
    deduplicate_lines,
    drop_lines,
    hash_lines,
)
from flagfall.sources.workspace import materialize
from tests.builders import sort_rows, collect_rows
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    make_documents_df,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.stops import stopped_before

FOOTER = "Subscribe to our newsletter"


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize(line):
        return line.strip(ASCII_WHITESPACE).translate(ASCII_LOWER)

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in rows:
        for line_key in set(map(normalize, (text or "").split("\n"))):
            doc_ids_by_line[line_key].append(-1e99 if doc_id is None else doc_id)
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 20
            or len(ids := doc_ids_by_line[normalize(line)]) < 3
            or max(ids) in (doc_id, -1e99)
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(results)


def test_line_shared_by_three_documents_is_retained_only_in_latest(spark):
    two_doc_line = "Only two documents have this"
    rows = [
        (1, f"a\n{FOOTER}\n{two_doc_line}\n{two_doc_line}\n{two_doc_line}"),
        (5, f"{FOOTER}\nb\n{FOOTER}"),
        (3, f" {FOOTER.upper()}\r\n{two_doc_line}"),
    ]
    deduplicated = deduplicate_lines(make_documents_df(spark, rows), batches=1)
    assert collect_rows(deduplicated, "doc_id", "text", "n_dropped") == [
        (1, f"a\n{two_doc_line}\n{two_doc_line}\n{two_doc_line}", 1),
        (3, two_doc_line, 1),
        (5, f"{FOOTER}\nb\n{FOOTER}", 0),
    ]
    assert not uses_python_udf(deduplicated)


def test_edge_cases_and_hot_key_match_reference(spark, nothing_is_small):
    rng = random.Random(1)
    pool = [f"line number {n} of the pool" for n in range(150)]
    pool += [
        "😀" * 19,
        "😀" * 20,
        "É" * 20,
        "é" * 20,
        "\u00a0" + "a" * 20,
        "A" * 20 + "\x0b",
        "short",
        "",
    ] * 2
    rows = [(n - 20, "\n".join([*rng.choices(pool, k=6), FOOTER])) for n in range(70)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        rows[0],
        rows[69],
        (7, pool[3]),
        (None, FOOTER),
        (2**62, pool[0]),
    ]
    rows += [(None, "No row with an id holds this")] * 3 + [
        (200, "\n".join(pool[::2] * 200))
    ]
    deduplicated = deduplicate_lines(
        with_conflicting_columns(make_documents_df(spark, rows)), batches=5
    )
    assert collect_rows(
        deduplicated, "doc_id", "text", "n_lines", "n_dropped"
    ) == reference_line_dedup(rows)
    assert collect_rows(deduplicated.select("lines", "batch").distinct()) == [
        ("theirs", "theirs")
    ]


def test_index_compacts_reopens_and_counts_interrupted_or_replayed_batches_once(
    spark, tmp_path
):
    batches = [
        make_documents_df(
            spark, [(9 - n, f"{FOOTER}\nA line that only batch {n} brings")]
        )
        for n in range(5)
    ]
    for batch_id, batch_df in enumerate(batches):
        index = LineIndex(spark, os.path.relpath(tmp_path / "the index"))
        if batch_id == 1:
            with stopped_before("_COMPLETE"):
                index.add(hash_lines(batch_df), batch_id)
        index.add(hash_lines(batch_df), batch_id)
        index.add(hash_lines(batch_df), batch_id)
        deduplicated = drop_lines(
            batch_df, materialize(index.repeats_in(hash_lines(batch_df)))
        )
        assert collect_rows(deduplicated, "n_dropped") == [(int(batch_id >= 2),)]
    assert [run.batches for run in index.runs()] == [range(0, 4), range(4, 5)]
    assert [index._read(run).count() for run in index.runs()] == [5, 1]

    entries = _count_documents(hash_lines(batches[0]))
    plan = (
        index._without_settled(entries, index.runs()[0])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    with pytest.raises(ValueError, match="Batch 5"):
        index.add(hash_lines(batches[0]), 6)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_documents_df(spark, []), batches=2).collect() == []
