"""Schema-on-read for JSON messages: arbitrary fields are stored as variants and typed when read."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    is_variant_null,
    map_filter,
    to_json,
    variant_get,
    when,
)

from tradeloom.functions.json_values import (
    is_json,
    json_boolean,
    json_integer,
    json_type,
    json_number,
    json_text,
    json_texts,
    parse_json_variant,
)
from tradeloom.operators.relational import compute_once

# Each reader accepts one JSON type and returns null for others; "json" returns any as JSON text.
FIELD_READERS = {
    "number": json_number,
    "integer": json_integer,
    "text": json_text,
    "texts": json_texts,
    "boolean": json_boolean,
    "json": to_json,
}


def parse_variant_objects(messages: DataFrame) -> DataFrame:
    """Parse JSON objects into the ``fields`` variant and give other messages a reject ``reason``.

    The reason is ``malformed``, ``not_object``, or ``oversized`` for an object that exceeds the
    variant limits. Only rejected messages keep their raw ``value``.
    """
    value = col("value")
    starts_with_brace = value.rlike(r"\A\s*\{")
    parsed = compute_once(
        messages, fields=when(starts_with_brace, parse_json_variant(value))
    )
    reason = when(~is_json(value), "malformed").when(starts_with_brace, "oversized")
    reject_cols = {"reason": reason.otherwise("not_object"), "value": value}
    return parsed.withColumns(
        {
            name: when(col("fields").isNull(), column)
            for name, column in reject_cols.items()
        }
    )


def read_fields(field_specs: Mapping[str, Sequence[str]]) -> list[Column]:
    """Build a column for each name mapped to a (path, type), e.g. ``("$.origin.price", "number")``.

    Paths are case-sensitive. See ``FIELD_READERS`` for the supported types.
    """
    if (
        unknown := {field_type for _, field_type in field_specs.values()}
        - FIELD_READERS.keys()
    ):
        raise ValueError(
            f"a field is read as {', '.join(FIELD_READERS)}, not {sorted(unknown)}"
        )
    return [
        FIELD_READERS[field_type](variant_get("fields", path, "variant")).alias(name)
        for name, (path, field_type) in field_specs.items()
    ]


def non_null_fields() -> Column:
    """Return the non-null top-level fields as a map of variants."""
    field_map = col("fields").cast("map<string, variant>")
    return map_filter(field_map, lambda _, value: ~is_variant_null(value))


def field_timeline(objects: DataFrame) -> DataFrame:
    """Return the message count and first/last arrival per top-level ``field`` and JSON ``kind``."""
    exploded = objects.select(
        "arrival_time", explode(non_null_fields()).alias("field", "value")
    )
    return exploded.groupBy("field", json_type(col("value")).alias("kind")).agg(
        count("*").alias("messages"),
        F.min("arrival_time").alias("first_seen"),
        F.max("arrival_time").alias("last_seen"),
    )
