"""Filter out documents that are short, repetitive, or have atypical tokenizer metrics for their language or script."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.expressions import let
from flagfall.llm.fertility import MEASURES, FertilityMeter, Vocabularies
from flagfall.llm.rows import expand_struct
from flagfall.llm.words import TextFunction, TokenizedTexts, byte_counts, map_texts


@dataclass(frozen=True)
class QualityBounds:
    """Expected tokenizer metric bounds for long prose. They are relaxed for short texts, whose metrics are noisier."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_fallback_share: float
    min_token_entropy: float

    def holds(self, metrics: Column) -> Column:
        tolerance = 1 / F.sqrt(F.greatest(metrics["n_tokens"], F.lit(1)))
        lower = self.min_chars_per_token * (1 - tolerance)
        upper = self.max_chars_per_token * (1 + tolerance)
        return (
            metrics["chars_per_token"].between(lower, upper)
            & (
                metrics["byte_fallback_share"]
                <= self.max_byte_fallback_share + tolerance
            )
            & (metrics["token_entropy"] >= self.min_token_entropy - 3 * tolerance)
        )


# Bounds for the default vocabularies. Scripts with poor vocabulary coverage tokenize into single characters or bytes.
BANDS = {
    "latin": QualityBounds(1.6, 7.0, 0.1, 5.0),
    "greek": QualityBounds(1.0, 5.0, 0.15, 4.5),
    "cyrillic": QualityBounds(1.1, 6.0, 0.15, 4.5),
    "semitic": QualityBounds(0.9, 5.0, 0.2, 4.0),
    "indic": QualityBounds(0.3, 4.0, 1.0, 1.0),
    "cjk": QualityBounds(0.5, 3.0, 0.6, 4.0),
    "other": QualityBounds(0.3, 7.0, 1.0, 1.0),
    "vi": QualityBounds(1.2, 7.0, 0.3, 4.5),
    # Alphabets within "indic" and "other" need separate bounds: prose in one scores like random letters in another.
    "armenian": QualityBounds(0.6, 7.0, 0.4, 3.8),
    "devanagari": QualityBounds(0.62, 4.0, 0.28, 3.8),
    "bengali": QualityBounds(0.35, 4.0, 0.52, 2.7),
    "gurmukhi": QualityBounds(0.35, 4.0, 0.88, 2.7),
    "gujarati": QualityBounds(0.3, 4.0, 0.85, 2.2),
    "tamil": QualityBounds(0.8, 4.0, 0.45, 3.7),
    "telugu": QualityBounds(0.4, 4.0, 0.75, 2.4),
    "kannada": QualityBounds(0.45, 4.0, 0.63, 2.5),
    "malayalam": QualityBounds(0.35, 4.0, 0.85, 2.7),
    "sinhala": QualityBounds(0.4, 4.0, 0.74, 2.9),
    "thai": QualityBounds(0.88, 4.0, 0.1, 4.9),
    "tibetan": QualityBounds(0.3, 4.0, 0.63, 2.1),
    "myanmar": QualityBounds(0.3, 7.0, 0.66, 1.8),
    "georgian": QualityBounds(0.3, 7.0, 0.11, 2.0),
    "khmer": QualityBounds(0.4, 7.0, 0.43, 2.7),
}

# UTF-8 lead bytes of each script's letters. Thai and Tibetan are grouped with the Indic scripts.
_LEAD_BYTES = {
    "none": [],
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": [0xCE, 0xCF],
    "cyrillic": range(0xD0, 0xD4),
    "semitic": range(0xD7, 0xDD),
    "indic": [0xE0],
    "cjk": range(0xE3, 0xEE),
    "other": [0xD4, 0xD5, 0xD6, 0xDD, 0xDE, 0xDF, 0xE1],
}
_IN_SCRIPT = np.array(
    [
        [byte in lead_bytes for lead_bytes in _LEAD_BYTES.values()]
        for byte in range(256)
    ],
    float,
)
# Code point ranges of the alphabets that share a script's lead bytes.
_ALPHABETS = {
    "armenian": slice(0x0530, 0x0590),
    "devanagari": slice(0x0900, 0x0980),
    "bengali": slice(0x0980, 0x0A00),
    "gurmukhi": slice(0x0A00, 0x0A80),
    "gujarati": slice(0x0A80, 0x0B00),
    "odia": slice(0x0B00, 0x0B80),
    "tamil": slice(0x0B80, 0x0C00),
    "telugu": slice(0x0C00, 0x0C80),
    "kannada": slice(0x0C80, 0x0D00),
    "malayalam": slice(0x0D00, 0x0D80),
    "sinhala": slice(0x0D80, 0x0E00),
    "thai": slice(0x0E00, 0x0E80),
    "lao": slice(0x0E80, 0x0F00),
    "tibetan": slice(0x0F00, 0x1000),
    "myanmar": slice(0x1000, 0x10A0),
    "georgian": slice(0x10D0, 0x1100),
    "khmer": slice(0x1780, 0x1800),
}
_SYMBOLS = list(b"#*$%&|<>")
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_tokens",
)
_SCRIPT_COLUMNS = ("script", "alphabet")
_FIELD_TYPES = (
    dict.fromkeys(_COUNT_COLUMNS, "bigint")
    | dict.fromkeys(MEASURES, "double")
    | dict.fromkeys(_SCRIPT_COLUMNS, "string")
)


@dataclass(frozen=True)
class QualityRules:
    """A quality filter that keeps documents that pass the base rule and have tokenizer metrics within bounds.

    The base rule requires at least `min_words` words, with at most `max_repeat_percent` of them in repeated n-grams
    of `repeat_window` words. Bounds are looked up in `bands` by the document's `lang`, falling back to its alphabet
    and then to its dominant script. Text without letters has no script bounds. The default "indic" and "other"
    bounds, used for alphabets without their own entry, reject almost nothing.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8
    bands: Mapping[str, QualityBounds] | None = None
    vocabularies: Vocabularies | None = None

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add counts and metrics for each full text, along with `script`, `alphabet`, `base_failed` and `kept`.

        Rows are evaluated independently, so duplicate rows get the same result. Null or empty text has all-zero
        counts and fails the base rule. `lang` may be null or missing. All bounds are inclusive.
        """

        def add_flags(metrics: Column) -> Column:
            flags = self._fails_base(metrics).alias("base_failed"), self._keeps(
                metrics, docs
            ).alias("kept")
            return F.struct(
                *(metrics[name].alias(name) for name in _FIELD_TYPES), *flags
            )

        return expand_struct(docs, let(self._measures(docs), add_flags))

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that `judge` marks as kept, unchanged and without a shuffle."""
        return docs.where(
            let(self._measures(docs), lambda metrics: self._keeps(metrics, docs))
        )

    def _fails_base(self, metrics: Column) -> Column:
        n_words = metrics["n_words"]
        return (n_words < self.min_words) | (
            100 * metrics["n_repeat_words"] > self.max_repeat_percent * n_words
        )

    def _keeps(self, metrics: Column, docs: DataFrame) -> Column:
        language = (
            F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None)
        )
        bands = BANDS if self.bands is None else self.bands
        in_bounds = {name: bounds.holds(metrics) for name, bounds in bands.items()}
        by_language = (
            F.when(language == name, in_bounds[name])
            for name in in_bounds
            if name not in _LEAD_BYTES | _ALPHABETS
        )
        by_alphabet = (
            F.when(metrics["alphabet"] == name, in_bounds[name])
            for name in in_bounds
            if name in _ALPHABETS
        )
        by_script = (
            F.when(metrics["script"] == name, in_bounds[name])
            for name in in_bounds
            if name in _LEAD_BYTES
        )
        return ~self._fails_base(metrics) & F.coalesce(
            *by_language, *by_alphabet, *by_script, F.lit(False)
        )

    def _measures(self, docs: DataFrame) -> Column:
        spark = docs.sparkSession
        ngram_size = self.repeat_window
        vocab_broadcast = spark.sparkContext.broadcast(
            (self.vocabularies or Vocabularies.in_folder()).read(spark)
        )

        def make_metrics_fn() -> TextFunction:
            meter = FertilityMeter(*vocab_broadcast.value)

            def compute_metrics(texts: list[bytes]) -> list:
                words = TokenizedTexts(texts)
                counts = byte_counts(texts)
                letter_counts = counts @ _IN_SCRIPT
                scripts = np.array(list(_LEAD_BYTES))[letter_counts.argmax(axis=1)]
                columns = meter.measure(words) | {
                    "n_words": words.counts,
                    "n_symbols": counts[:, _SYMBOLS].sum(axis=1),
                    "n_dup_lines": list(map(_count_duplicate_lines, texts)),
                    "n_repeat_words": _count_repeated_words(words, ngram_size),
                    "script": scripts,
                    "alphabet": pa.array(
                        map(
                            _detect_alphabet, texts, scripts, letter_counts.max(axis=1)
                        ),
                        pa.string(),
                    ),
                }
                return [columns[name] for name in _FIELD_TYPES]

            return compute_metrics

        # Larger batches have a higher share of duplicate words, which only need to be tokenized once.
        return map_texts(
            make_metrics_fn,
            ", ".join(f"{name} {dtype}" for name, dtype in _FIELD_TYPES.items()),
            slice_bytes=2**21,
        )


def _detect_alphabet(text: bytes, script: str, letters: float) -> str | None:
    """Return the alphabet in `_ALPHABETS` that accounts for over half of the script's `letters`, or None."""
    if script not in ("indic", "other"):
        return None
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    counts = np.bincount(code_points[code_points < 0x2000])
    return next(
        (
            name
            for name, block in _ALPHABETS.items()
            if 2 * counts[block].sum() > letters
        ),
        None,
    )


def _count_duplicate_lines(text: bytes) -> int:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    """Count the words covered by n-grams that repeat within each text. N-grams are compared by 64-bit hash."""
    starts, hashes = words.shingles(ngram_size)
    duplicate_starts = starts[
        pd.Index(hashes + words.owner[starts].view(np.uint64)).duplicated(keep=False)
    ]
    covered = np.zeros(len(words.ids), bool)
    for offset in range(ngram_size):
        covered[duplicate_starts + offset] = True
    return words.total(covered)
