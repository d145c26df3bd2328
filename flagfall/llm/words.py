"""Vectorized tokenization and text processing with Arrow and NumPy inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from flagfall.functions.columns import ColumnOrName, as_column
from flagfall.session import held_setting

# `bytes.translate` table that lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
LETTERS_AND_DIGITS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_BATCH_BYTES = 2**21
_HASH_SEED = 42
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

TextFunction = Callable[[list[bytes]], Sequence[np.ndarray | pa.Array | list]]


def map_texts(
    prepare: Callable[[], TextFunction],
    fields: str,
    text: ColumnOrName = "text",
    slice_bytes: int = 2**19,
) -> Column:
    """Map each text to a struct of `fields` using an Arrow UDF.

    `prepare` is called once per task. It returns a function that takes a list of UTF-8 texts, with nulls passed as
    empty, and returns one array per field. To bound memory, each list is flushed once it reaches `slice_bytes`.
    Individual texts are never split.
    """
    schema = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(schema)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_fn = None
        for batch in batches:
            text_fn = text_fn or prepare()
            for texts in _slices(batch, slice_bytes):
                yield pa.StructArray.from_arrays(text_fn(texts), schema.names).cast(
                    arrow_type
                )

    return F.arrow_udf(apply, schema)(as_column(text).cast("string").cast("binary"))


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to about 2 MB for jobs run in this context. Larger texts are still sent whole.

    Default batches hold tens of MB of documents, and each task keeps several copies off-heap.
    """
    return held_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
    )


def _slices(batch: pa.Array, slice_bytes: int) -> Iterator[list[bytes]]:
    texts, size = [], 0
    for text in batch:
        texts.append(text.as_py() or b"")
        size += len(texts[-1])
        if size >= slice_bytes:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def hash_values(values: pa.Array) -> np.ndarray:
    """Hash each byte string with XXH64, using the same seed as Spark's `xxhash64`."""
    strings = values.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, strings, repeat(_HASH_SEED)), np.uint64, len(strings)
    )


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return first * _ODD_MULTIPLIER + second


class TokenizedTexts:
    """A batch of texts, tokenized on ASCII whitespace and flattened into one token sequence.

    For each token, `ids` holds its index in `vocabulary`, `owner` the index of its text, and `position` its offset
    within that text.
    """

    def __init__(self, texts: Sequence[bytes]):
        stripped = pa.array([text.strip() or None for text in texts], pa.large_binary())
        token_lists = pc.ascii_split_whitespace(stripped.view(pa.large_string()))
        encoded = token_lists.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary.view(pa.large_binary())
        self.ids = encoded.indices.to_numpy()
        self.counts = (
            pc.list_value_length(token_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    @cached_property
    def position(self) -> np.ndarray:
        return spans(np.zeros_like(self.counts), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of tokens from each token to the end of its text, inclusive."""
        return np.repeat(self.counts, self.counts) - self.position

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        return hash_values(self.vocabulary)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each `width`-token shingle in a text. Hashes are stable across tasks."""
        hashes = token_hashes = self.vocabulary_hashes[self.ids]
        for offset in range(1, width):
            hashes = combine_hashes(hashes[:-1], token_hashes[offset:])
        starts = np.flatnonzero(self.remaining >= width)
        return starts, hashes[starts]

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the tokens of each span with single spaces."""
        tokens = self.vocabulary.take(self.ids[spans(starts, lengths)])
        return pc.binary_join(
            to_list_array(tokens, lengths), pa.scalar(b" ", pa.large_binary())
        )

    def total(
        self, values: np.ndarray | None = None, owner: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum `values` per text, or count entries if `values` is omitted.

        Assumes one entry per token unless `owner` gives the text index of each entry.
        """
        return np.bincount(
            self.owner if owner is None else owner, values, len(self.counts)
        )


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(np.append(0, np.cumsum(lengths)), values)


def count_term_frequencies(
    owner: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and term frequency for each distinct (text, term) pair."""
    keys, counts = np.unique(owner << 32 | term_ids, return_counts=True)
    return keys >> 32, counts


def byte_counts(texts: Sequence[bytes]) -> np.ndarray:
    """Return a 256-bin byte histogram for each text, one per row."""
    return np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
