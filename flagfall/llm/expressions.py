"""Column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.columns import ColumnOrName

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"\S++")).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. `lower` is much faster than `translate`, but is only safe for pure ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def utf32_slice(encoded: Column, start: Column, stop: Column) -> Column:
    """Extract code points [`start`, `stop`) from UTF-32 text without scanning from the beginning."""
    # The decoder strips one leading byte order mark (BOM), so prepend one to preserve any BOM in the text itself.
    slice_bytes = F.substr(
        encoded, 4 * start + 1, 4 * F.greatest(stop - start, F.lit(0))
    )
    return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), slice_bytes), "UTF-32")


def uniform_draw(*columns: ColumnOrName) -> Column:
    """Hash `columns` to a deterministic uniform value strictly between 0 and 1, so its odds and log are finite."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(2**52)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using `combine`, in floor(log2(n)) + 1 passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        )
        return F.aggregate(exponents, array, scan_step)

    return let(values, scan)
