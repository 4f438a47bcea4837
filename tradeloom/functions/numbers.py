"""Strict number parsing, integer arithmetic and deterministic pseudo-random values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    lit,
    nanvl,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

DECIMAL_CHARACTERS = "[0123456789.eE +-]+"


def is_finite(number: Column) -> Column:
    """Return whether the number is finite. NaN fails because Spark orders it above every number."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Infinity times 0 is NaN. Unlike a conditional, this lets Spark evaluate the number only once.
    return nanvl(number + number * 0.0, lit(None))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, or return null if it is invalid.

    Surrounding spaces are allowed, and the result may overflow to infinity.
    """
    # The cast alone would also accept NaN, Infinity, hexadecimal and suffixes such as "1d".
    return when(text.rlike(rf"\A{DECIMAL_CHARACTERS}\z"), text.try_cast("double"))


def to_number(text: Column) -> Column:
    """Parse a decimal string as a double, or return null if it is invalid or not finite."""
    return finite_or_null(parse_decimal(text))


def floor_div(number: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Return a 64-bit hash that, unlike ``rand``, is stable across partitioning and retries."""
    return xxhash64(lit(seed).cast("bigint"), *keys)


def seeded_fraction(seed: int, *keys: Column | str) -> Column:
    """Return ``seeded_hash`` scaled to the interval [0, 1)."""
    return shiftrightunsigned(seeded_hash(seed, *keys), 11) / float(1 << 53)
