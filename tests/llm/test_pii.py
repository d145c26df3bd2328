"""PII detection and redaction tests. All addresses, numbers and tokens are synthetic."""

import random
import re

import pytest

from flagfall.llm.pii import fit_detector
from flagfall.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    uses_python_udf,
    with_conflicting_columns,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    return (
        14 <= len(digits) <= 19
        and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_base_spans(text: str | None) -> list[tuple]:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def test_base_spans_match_reference_rules_on_fuzzed_text(spark, detector):
    rng = random.Random(6)
    fragments = [*"@@..--+ _(\n😀é0", "a", "b.c", "x@y.z", "256", "255", "007", "1.2.3"]
    fragments += ["4111 1111 1111 1111", "+1 555 0100"]
    texts = (
        ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
        + EDGE_CASE_TEXTS[:-1]
        + ["a@b.c_d@e.f"]
    )
    for row in detector.find(make_documents_df(spark, enumerate(texts))).collect():
        assert [span[:3] for span in row.spans if span.is_base] == reference_base_spans(
            row.text
        )


def test_high_precision_and_recall_on_held_out_examples(spark, detector):
    rows = detector.find(
        generate_synthetic_examples(spark, 30, seed=1).withColumnRenamed(
            "spans", "truth"
        )
    ).collect()
    predicted, expected = (
        {(row.text, *span[:3]) for row in rows for span in row[column]}
        for column in ("spans", "truth")
    )
    assert len(predicted & expected) >= 0.96 * max(len(predicted), len(expected))


def test_context_disambiguates_values_with_same_format(spark, detector):
    redactions = {
        "You can call 2025550143 tonight": "You can call [PHONE] tonight",
        "Your order 2025550143 has shipped": "Your order 2025550143 has shipped",
        "my credit card is 4111111111111112.": "my credit card is [CARD].",
        "the parcel 4111111111111112 is late": "the parcel 4111111111111112 is late",
        "ask jo [at] example [dot] org at 12:30:45": "ask [EMAIL] at 12:30:45",
        f"token = '{'3fa9' * 10}'": "token = '[SECRET]'",
        "log in with password=hunter2hunter2 on page=chapter12": "log in with password=[SECRET] on page=chapter12",
        f"fixed in commit {'3fa9' * 10}": f"fixed in commit {'3fa9' * 10}",
        "\ufeff😀 +1 (202) 555-0143\ufeff é 192.0.2.1@example.org": "\ufeff😀 [PHONE]\ufeff é [EMAIL]",
        "4111111111111111 5555555555554444": "[CARD] [CARD]",
        generate_prose(1): generate_prose(1),
        "": "",
        None: None,
    }
    redacted = detector.redact(
        with_conflicting_columns(
            make_documents_df(spark, [(None, text) for text in redactions] * 2)
        )
    )
    assert [(row.text, row.row) for row in redacted.collect()] == [
        (text, "theirs") for text in redactions.values()
    ] * 2
    assert not uses_python_udf(redacted)


def test_context_keyword_applies_to_list_items_until_next_keyword(spark, detector):
    redactions = {
        "call 2025550143 or 2025550144": "call [PHONE] or [PHONE]",
        "😀 é call 2025550143,2025550144,2025550145": "😀 é call [PHONE],[PHONE],[PHONE]",
        "order 2025550143 or 2025550144": "order 2025550143 or 2025550144",
        "order 2025550143, call 2025550144": "order 2025550143, call [PHONE]",
        "call 2025550143 on order 2025550144": "call [PHONE] on order 2025550144",
    }
    redacted = detector.redact(make_documents_df(spark, enumerate(redactions)))
    assert [row.text for row in redacted.collect()] == list(redactions.values())


def test_handles_long_repeated_sequences_and_many_spans(spark, detector):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "@" + "x" * 300_000,
        "a@" + "b." * 100_000 + "c",
        "é a@b.cd " * 20_000,
    ]
    redacted = detector.redact(make_documents_df(spark, enumerate(texts))).collect()
    assert [len(row.spans) for row in redacted] == [0, 0, 0, 1, 20_000]
    assert redacted[-1].text == "é [EMAIL] " * 20_000


def test_untrained_detector_finds_only_base_spans_and_empty_input_returns_no_rows(
    spark,
):
    detector = fit_detector(generate_synthetic_examples(spark, 0))
    (row,) = detector.find(
        make_documents_df(spark, [(1, "call 2025550143 or a@b.cd")])
    ).collect()
    assert [span[:3] for span in row.spans] == [("email", 19, 25)]
    assert detector.find(make_documents_df(spark, [])).collect() == []
