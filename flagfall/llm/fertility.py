"""Tokeniser fertility metrics for public vocabularies: characters per token, byte fallback rate and token entropy."""

import base64
import os
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import SparkSession

from flagfall.llm.words import TokenizedTexts, spans, count_term_frequencies
from flagfall.sources.files import Location

MEASURES = ("chars_per_token", "byte_fallback_share", "token_entropy")

_SENTENCEPIECE_FILE = "piece_bpe_32k.model"
_TIKTOKEN_FILE = "byte_bpe_multi_50k.tiktoken"
_MAX_FILE_BYTES = 32 * 1024 * 1024
# Pre-tokenisation pattern that splits the text before byte-level BPE merges are applied.
_PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is slow on very long words, so they are tokenised in chunks of this many characters.
_WORD_CHUNK_SIZE = 512


@dataclass(frozen=True)
class Vocabularies:
    """Paths to a SentencePiece model with byte fallback and to a byte-level BPE ranks file."""

    piece_model: str
    byte_ranks: str

    @classmethod
    def in_folder(cls, folder: str | None = None) -> "Vocabularies":
        """Return the standard file paths in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
        return cls(f"{folder}/{_SENTENCEPIECE_FILE}", f"{folder}/{_TIKTOKEN_FILE}")

    def read(self, spark: SparkSession) -> list[bytes]:
        return [
            Location(spark, path).read_bytes(_MAX_FILE_BYTES)
            for path in (self.piece_model, self.byte_ranks)
        ]


class FertilityMeter:
    """Computes fertility metrics word by word, tokenising each distinct word once. Whitespace produces no tokens."""

    def __init__(self, piece_model: bytes, byte_ranks: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.is_byte = np.array(self.pieces.is_byte(list(range(len(self.pieces)))))
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, byte_ranks.splitlines())
        }
        self.bpe = tiktoken.Encoding(
            "bytes", pat_str=_PRETOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def measure(self, words: TokenizedTexts) -> dict[str, np.ndarray]:
        """Compute `word_chars`, `n_tokens` and the `MEASURES` for each text. All are zero for a text with no words.

        The byte fallback share uses the SentencePiece model, and the other metrics use the byte-level BPE vocabulary.
        Token entropy is the Renyi entropy of order 2, in bits: the negative log probability that two of the text's
        tokens are equal. Unlike Shannon entropy, its estimate does not grow with text length.
        """
        distinct_words = [
            word.decode(errors="replace")
            for word in words.vocabulary.to_numpy(zero_copy_only=False)
        ]
        word_lengths = pc.utf8_length(
            pa.array(distinct_words, pa.large_string())
        ).to_numpy()
        chunks = [
            word[start : start + _WORD_CHUNK_SIZE]
            for word in distinct_words
            for start in range(0, len(word), _WORD_CHUNK_SIZE)
        ]
        chunk_word_ids = np.repeat(
            np.arange(len(word_lengths)), -(-word_lengths // _WORD_CHUNK_SIZE)
        )

        def flatten_with_word_ids(
            encoded: list[list[int]],
        ) -> tuple[np.ndarray, np.ndarray]:
            tokens = np.fromiter(chain.from_iterable(encoded), np.int64)
            return tokens, np.repeat(
                chunk_word_ids, np.fromiter(map(len, encoded), np.int64)
            )

        def count_per_text(token_word_ids: np.ndarray) -> np.ndarray:
            return words.total(
                np.bincount(token_word_ids, minlength=len(word_lengths))[words.ids]
            )

        pieces, piece_word_ids = flatten_with_word_ids(
            self.pieces.encode(chunks, num_threads=1)
        )
        tokens, token_word_ids = flatten_with_word_ids(
            [self.bpe.encode_ordinary(" " + chunk) for chunk in chunks]
        )
        token_counts = np.bincount(token_word_ids, minlength=len(word_lengths))
        token_sequence = tokens[
            spans(
                (np.cumsum(token_counts) - token_counts)[words.ids],
                token_counts[words.ids],
            )
        ]
        text_indices, term_freqs = count_term_frequencies(
            np.repeat(words.owner, token_counts[words.ids]), token_sequence
        )

        word_chars = words.total(word_lengths[words.ids])
        n_tokens = count_per_text(token_word_ids)
        n_pieces = count_per_text(piece_word_ids)
        n_bytes = count_per_text(piece_word_ids[self.is_byte[pieces]])
        return {
            "word_chars": word_chars,
            "n_tokens": n_tokens,
            "chars_per_token": word_chars / np.maximum(n_tokens, 1),
            "byte_fallback_share": n_bytes / np.maximum(n_pieces, 1),
            "token_entropy": np.log2(
                (n_tokens * (n_tokens - 1) + 1)
                / (words.total(term_freqs * (term_freqs - 1), text_indices) + 1)
            ),
        }
