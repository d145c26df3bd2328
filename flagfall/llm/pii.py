"""PII detection and redaction: regexes generate candidate spans, and boosted trees classify the ambiguous ones.

Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are base spans, which are
always accepted. The model uses format and context features to also detect obfuscated email addresses, IPv6, mistyped
cards, national phone numbers, social security numbers, bank accounts and access tokens. Detection is a single per-row
expression: it needs no shuffle, and no Python runs on the executors.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.boosting import fit_boosted_trees
from flagfall.llm.expressions import let, prefix_scan, utf32_slice, text_or_empty
from flagfall.llm.pii_candidates import (
    FEATURES,
    PII_KINDS,
    featurize_candidates,
    find_candidates,
)
from flagfall.llm.rows import pack_rows, unpack_rows
from flagfall.llm.training import calibrate, sigmoid
from flagfall.sources.workspace import materialize, scratch_scope

_THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99)
_UNREACHABLE_THRESHOLD = 2.0
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class PiiDetector:
    """`log_odds` is SQL over a featurized candidate `c`; `thresholds` maps each kind to its minimum probability."""

    log_odds: str
    thresholds: Mapping[str, float]

    def find(self, docs: DataFrame) -> DataFrame:
        """Add the `spans` (kind, start, end, is_base, chance) found in each full text, sorted by start and then kind.

        Offsets are zero-based code points, and `end` is exclusive. Base spans may overlap. A non-base span contained
        in another span is dropped; among those with identical offsets, the most probable is kept. Null or empty text
        has no spans. Rows are processed independently, so duplicate rows get the same result.
        """
        threshold_cases = " ".join(
            f"WHEN '{kind}' THEN {threshold!r}D"
            for kind, threshold in self.thresholds.items()
        )
        probability_sql = f"if(c.is_base, 1D, 1 / (1 + exp(-({self.log_odds}))))"
        scored_sql = f"transform(candidates, c -> struct(c.kind, c.start, c.end, c.is_base, {probability_sql} AS chance))"
        accepted_spans = F.expr(
            f"filter({scored_sql}, c -> c.is_base OR c.chance >= CASE c.kind {threshold_cases} END)"
        )
        candidates_df = pack_rows(
            docs, find_candidates(text_or_empty()).alias("candidates")
        )
        return unpack_rows(
            candidates_df.withColumn("candidates", featurize_candidates("candidates")),
            spans=_drop_nested_spans(accepted_spans),
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Run `find` and replace each span in `text` with a placeholder such as `[EMAIL]`. Null text stays null."""
        spans_df = pack_rows(self.find(docs), "text", "spans")
        redacted_text = F.when(
            F.size("spans") > 0, _replace_spans(F.col("text"), F.col("spans"))
        ).otherwise(F.col("text"))
        return unpack_rows(spans_df, text=redacted_text)


def fit_detector(
    annotated_df: DataFrame, precision: float = 0.97, max_examples: int = 50_000
) -> PiiDetector:
    """Train a detector on texts whose PII is fully annotated in `spans` (kind, start, end).

    Uses a deterministic sample of up to `max_examples` candidates. Two thirds train the trees. The rest are held out
    to calibrate them and to select the lowest threshold that reaches `precision` for each kind. If no threshold does,
    only base spans are reported for that kind.
    """
    feature_cols = [f"c.features.{name}" for name in FEATURES]
    is_annotated = (
        "exists(spans, s -> s.kind = c.kind AND s.start = c.start AND s.end = c.end)"
    )
    candidates_df = (
        annotated_df.select(
            "spans",
            F.xxhash64("text").alias("text_hash"),
            find_candidates(text_or_empty()).alias("candidates"),
        )
        .select(
            "spans",
            "text_hash",
            F.explode(featurize_candidates("candidates")).alias("c"),
        )
        .filter("NOT c.is_base")
        .selectExpr(
            "text_hash", "c", f"int({is_annotated} <=> true) AS label", "1D AS weight"
        )
    )
    with scratch_scope():
        examples_df = materialize(
            candidates_df.orderBy("text_hash", "c").limit(max_examples)
        )
        held_out = F.pmod("text_hash", F.lit(_CALIBRATION_FOLDS)) == 0
        train_data = np.array(
            sorted(
                examples_df.filter(~held_out).select("label", *feature_cols).collect()
            ),
            float,
        )
        train_data = train_data.reshape(-1, len(feature_cols) + 1)
        trees_sql = fit_boosted_trees(train_data[:, 1:], train_data[:, 0], feature_cols)
        calibration_df = examples_df.filter(held_out).selectExpr(
            "*", f"transform(array(c), c -> {trees_sql})[0] AS margin"
        )
        intercept, slope = calibrate(calibration_df, "margin", ridge=1.0)
        calibration_rows = calibration_df.select("c.kind", "margin", "label").collect()

    def select_threshold(kind: str) -> float:
        margins, labels = (
            np.array([row[1:] for row in calibration_rows if row.kind == kind], float)
            .reshape(-1, 2)
            .T
        )
        labels_by_cutoff = {
            cutoff: labels[sigmoid(intercept + slope * margins) >= cutoff]
            for cutoff in _THRESHOLDS
        }
        return next(
            (
                cutoff
                for cutoff, accepted in labels_by_cutoff.items()
                if len(accepted) and accepted.mean() >= precision
            ),
            _UNREACHABLE_THRESHOLD,
        )

    return PiiDetector(
        f"{intercept!r}D + {slope!r}D * ({trees_sql})",
        {kind: select_threshold(kind) for kind in PII_KINDS},
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Drop non-base spans that are fully contained in another span."""

    def drop_nested(sorted_spans: Column) -> Column:
        def filter_by_end(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: span["is_base"] | (span["end"] > max_ends[i]),
            )

        return let(
            F.array_prepend(prefix_scan(sorted_spans["end"], F.greatest), 0),
            filter_by_end,
        )

    widest_first = _sort_spans(
        spans,
        lambda span: [span["start"], -span["end"], ~span["is_base"], -span["chance"]],
    )
    return _sort_spans(
        let(widest_first, drop_nested),
        lambda span: [
            span["start"],
            F.array_position(F.lit(list(PII_KINDS)), span["kind"]),
        ],
    )


def _sort_spans(spans: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    return F.sort_array(
        F.transform(spans, lambda span: F.struct(*key_fn(span), span.alias("span")))
    )["span"]


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. The text is sliced as UTF-32 to avoid scanning up to each offset."""

    def build_redacted_text(encoded: Column, max_ends: Column) -> Column:
        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, i - 1))
            segment = F.concat(
                utf32_slice(encoded, prev_end, span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when(span["end"] > prev_end, segment)

        suffix = utf32_slice(encoded, F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    max_ends = prefix_scan(spans["end"], F.greatest)
    return let(
        F.encode(text, "UTF-32"),
        lambda encoded: let(max_ends, lambda ends: build_redacted_text(encoded, ends)),
    )
