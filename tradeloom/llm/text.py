"""Words, shingles and n-grams as Spark expressions."""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    greatest,
    least,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    substring,
    transform,
    when,
)

WORD = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.75


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 and mapping null to an empty string."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def doc_id_hashes(seed: int, count: int) -> list[Column]:
    """Derive up to eight engine-independent 32-bit hashes from SHA-256 of ``<seed>:<doc_id>``."""
    digest = sha2(concat(lit(f"{seed}:"), text_or_empty("doc_id")), 256)
    return [
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often a lambda references it."""
    return transform(array(value), body)[0]


def extract_words(text: Column, pattern: str = WORD) -> Column:
    """Extract all matches of ``pattern``; by default, tokens delimited by ASCII whitespace."""
    return regexp_extract_all(text, lit(pattern), 0)


def positions(count: Column) -> Column:
    """Return the sequence 1 to ``count``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(1), count)).otherwise(
        array().cast("array<int>")
    )


def build_shingles(
    words: Column, width: int, encode: Callable[[Column], Column]
) -> Column:
    """Encode each ``width``-word shingle. Shorter input yields one shingle; empty input, none."""

    def to_shingles(tokens: Column) -> Column:
        count = greatest(size(tokens) - width + 1, least(size(tokens), lit(1)))
        return transform(
            positions(count), lambda start: encode(F.slice(tokens, start, width))
        )

    return let(words, to_shingles)


def to_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a fraction so that comparisons can use integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError(f"a similarity must be above 0 and at most 1, not {threshold}")
    return Fraction(threshold).limit_denominator(1_000_000)


def meets_threshold(count: Column, total: Column, threshold: Fraction) -> Column:
    """Check whether ``count`` is at least ``threshold * total``."""
    return count * threshold.denominator >= total * threshold.numerator
