"""Builders for small document tables. All texts are synthetic."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "One",
    "ÉCOLE İ K\u00a0ß 😀\x00 x\x1cy\u2028z",
    "x" * 100_000,
]

# Names of the operators' output and intermediate columns.
_CONFLICTING_COLUMNS = (
    "row text_hash size count salt shard slot score kept words lines rank band weight copies document cell part order "
    "fingerprint root first batch spans strength n_words target draw importance script path_hash col pos a.b"
)
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
_VOCABULARY = "the of and to in a is that it with".split() + [
    a + b for a in _SYLLABLES for b in _SYLLABLES[::3]
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(3, len(_VOCABULARY) + 3)]


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words with Zipf-distributed frequencies."""
    rng = random.Random(seed)
    words = rng.choices(_VOCABULARY, _ZIPF_WEIGHTS, k=n_words)
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 3, 1])[0] for word in words
    ).strip()


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) tuples, optionally extended with lang and source."""
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    extra_columns = (
        F.lit("theirs").alias(name) for name in _CONFLICTING_COLUMNS.split()
    )
    return docs.select(
        "*", *extra_columns, F.create_map(F.lit("a"), F.lit(1)).alias("tags")
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
