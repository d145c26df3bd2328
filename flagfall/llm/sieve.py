"""A fixed-size Bloom filter, built with Spark and probed with NumPy, to prefilter joins without false negatives."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter is always 16 MB. With ten million hashes, the false positive rate is under 2%.
_BLOCK_BITS = 21

PLACE_FIELDS = "address bigint, bits bigint"


def bloom_positions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the `address` and `bits` of each unsigned hash.

    The address selects a 64-bit block in a filter of any size, and `bits` is a mask of three positions within it.
    """
    signed = hashes.view(np.int64)
    masks = 1 << (signed & 63) | 1 << (signed >> 6 & 63) | 1 << (signed >> 12 & 63)
    return (hashes >> 32).view(np.int64), masks


def build_bloom_filter(positions: DataFrame) -> np.ndarray:
    """Build a Bloom filter from a DataFrame of `bloom_positions` output."""
    block = F.col("address").bitwiseAND((1 << _BLOCK_BITS) - 1).alias("block")
    blocks = positions.groupBy(block).agg(F.bit_or("bits").alias("bits")).toArrow()
    bloom_filter = np.zeros(1 << _BLOCK_BITS, np.int64)
    bloom_filter[blocks["block"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom_filter


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    addresses, masks = bloom_positions(hashes)
    return bloom_filter[addresses & (len(bloom_filter) - 1)] & masks == masks
