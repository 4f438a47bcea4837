"""Parsing, formatting and distance functions for ``array<double>`` feature vectors."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_max,
    array_min,
    array_position,
    btrim,
    coalesce,
    concat,
    expr,
    lit,
    split,
    transform,
    when,
    zip_with,
)

from tradeloom.functions.numbers import DECIMAL_CHARACTERS, is_finite

Centers = Sequence[Sequence[float]]


def is_finite_vector(vector: Column) -> Column:
    """Return true if every coordinate is a finite number, otherwise false or null."""
    # Without a match, array_contains returns null rather than false if the array contains a null.
    return is_finite(array_max(vector)) & ~array_contains(vector, -math.inf)


def parse_vector(line: Column, dimensions: int) -> Column:
    """Parse ``[a,b,...]`` with exactly ``dimensions`` coordinates, or return null.

    Use ``is_finite_vector`` to validate the parsed coordinates.
    """
    pattern = r"\A\[" + ",".join([DECIMAL_CHARACTERS] * dimensions) + r"\]\z"
    coordinates = split(btrim(when(line.rlike(pattern), line), lit("[]")), ",")
    return coordinates.try_cast("array<double>")


def format_vector(vector: Column) -> Column:
    """Format a vector as ``[a,b,...]``, with enough precision to round-trip."""
    return concat(lit("["), array_join(vector.cast("array<string>"), ","), lit("]"))


def centers_literal(centers: Centers) -> Column:
    """Return the cluster centres as an ``array<array<double>>`` literal."""
    rows = (
        ",".join(f"double('{float(value)!r}')" for value in center)
        for center in centers
    )
    return expr(f"array({','.join(f'array({row})' for row in rows)})")


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def squared_distances(vector: Column, centers: Column) -> Column:
    """Return the squared distance from the vector to each centre."""
    return transform(centers, lambda center: squared_distance(vector, center))


def argmin(values: Column) -> Column:
    """Return the zero-based index of an array's minimum, taking the first on a tie."""
    # Non-nullable, so joining on it adds no null check that would recompute the array.
    return coalesce(array_position(values, array_min(values)) - 1, lit(0)).cast("int")
