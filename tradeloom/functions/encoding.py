"""Numeric encoding of categorical fields in trade messages.

A string's *code* is its UTF-16 code units in decimal, each zero-padded to three digits, then
concatenated and stripped of leading zeros: ``USD`` becomes ``85083068``. Its *id* is the code cast
to a number, and its *weight* is the code prefixed with ``0.``. A double preserves only the first
five or six encoded characters, and the distance between two weights reflects only spelling.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    concat,
    encode,
    expr,
    lit,
    regexp_replace,
    replace,
    split,
    substring,
    translate,
    upper,
    when,
)

from tradeloom.functions.text import has_text

# Defined by the wire format: the individually encoded currencies, the fallback bucket (whose code
# is empty), the default weight for missing text and the length of an institution code.
SUPPORTED_CURRENCIES = ("USD", "AUD", "GBP", "YEN", "EUR", "CAD")
OTHER = "OTHER"
EMPTY_WEIGHT = "0.00000000001"
INSTITUTION_LENGTH = 4

_HAS_CODE_PATTERN = rf"\A(?i)(?!{OTHER}\z|\x00*\z)"

# Encode any character as decimal digits; code points above U+FFFF use a surrogate pair.
_CHARACTER_DIGITS = """c -> CASE
    WHEN ascii(c) < 100 THEN lpad(string(ascii(c)), 3, '0')
    WHEN ascii(c) < 65536 THEN string(ascii(c))
    ELSE string(55296 + (ascii(c) - 65536) div 1024) || string(56320 + ascii(c) % 1024)
END"""

# Fast path for Latin-1 (nearly all input), three times faster than the per-character transform:
# "U" (85) is translated to U+A085, so its hex representation contains the decimal digits.
_LATIN = "".join(map(chr, range(0x20, 0x100)))
_LATIN_BCD_CHARS = "".join(
    chr(int(f"A{ord(character):03}", 16)) for character in _LATIN
)


def institution(swift_code: Column) -> Column:
    """Extract the institution prefix from a SWIFT code."""
    return substring(swift_code, 1, INSTITUTION_LENGTH)


def currency_bucket(
    currency: Column, keep: Sequence[str] = SUPPORTED_CURRENCIES
) -> Column:
    """Return the uppercased currency if it is in ``keep``, otherwise ``OTHER``."""
    return when(upper(currency).isin(*keep), upper(currency)).otherwise(OTHER)


def _encode_digits(text: Column) -> Column:
    """Concatenate the zero-padded decimal values of a string's UTF-16 code units."""
    bcd_hex = F.hex(encode(translate(text, _LATIN, _LATIN_BCD_CHARS), "UTF-16BE"))
    char_digits = call_function("transform", split(text, ""), expr(_CHARACTER_DIGITS))
    fast_path = when(text.rlike(r"\A[\x20-\xFF]*\z"), replace(bcd_hex, lit("A")))
    return fast_path.otherwise(array_join(char_digits, ""))


def code(text: Column) -> Column:
    """Return a string's code, or an empty string for null, empty or ``OTHER`` (case-insensitive)."""
    digits = regexp_replace(_encode_digits(text), r"\A0+", "")
    return when(text.rlike(_HAS_CODE_PATTERN), digits).otherwise("")


def numeric_id(text: Column) -> Column:
    """Return a string's code as the nearest double, or null if the code is empty."""
    return when(text.rlike(_HAS_CODE_PATTERN), _encode_digits(text)).try_cast("double")


def weight_text(text: Column) -> Column:
    """Return the weight of ``text`` as a full-precision, wire-format string."""
    return when(has_text(text), concat(lit("0."), code(text))).otherwise(EMPTY_WEIGHT)
