"""Schema inference for JSON messages with no predefined fields."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    length,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    reverse,
    schema_of_variant_agg,
    sort_array,
    when,
)

from tradeloom.functions.json_values import json_type, parse_json_map, parse_json_object
from tradeloom.operators.relational import compute_once

# Cap the schema size, which would grow without bound if a producer used data as field names.
MAX_SCHEMA_CHARACTERS = 2_000_000
WHOLE_MESSAGE = "_message"

_UNSTORABLE = re.compile(
    r"`[^`]*`|OBJECT<>?|\b(?:VOID|VARIANT)\b(?!:)|DECIMAL\(\d+,\d+\)"
)


def _deduplicate_map_keys(members: Column) -> Column:
    entries = reverse(map_entries(members))
    keys = reverse(map_keys(members))
    last_entries = F.filter(
        entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1
    )
    has_duplicates = F.size(array_distinct(map_keys(members))) < F.size(members)
    return when(has_duplicates, map_from_entries(last_entries)).otherwise(members)


def infer_fields(messages: DataFrame) -> DataFrame:
    """Return each JSON field's ``inferred_type``, non-null count (``filled``) and ``nested_type``.

    Integers mixed with other numbers widen to ``double``. Other mixed types and all-null fields
    fall back to ``string``. For duplicate keys within an object, the last value is used.
    """
    objects = compute_once(messages, members=parse_json_map(col("value")))
    members = _deduplicate_map_keys(col("members"))
    values = objects.select(explode(members).alias("field", "value"))
    values = values.withColumn("kind", json_type(col("value")))
    nested_value = when(col("kind").isin("array", "struct"), col("value"))
    fields = values.groupBy("field").agg(
        sort_array(collect_set("kind")).alias("kinds"),
        count("kind").alias("filled"),
        schema_of_variant_agg(nested_value).alias("nested_type"),
    )
    inferred_type = (
        when(F.size("kinds") == 1, get("kinds", 0))
        .when(col("kinds") == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return fields.select(
        "field", inferred_type.alias("inferred_type"), "filled", "nested_type"
    )


def _to_parquet_type(nested_type: str) -> str:
    """Convert a variant schema to a Parquet-compatible type, using strings for untyped values."""

    def replace_token(match: re.Match) -> str:
        token = match.group()
        if token.startswith("`"):
            return token
        if token.startswith("DECIMAL"):
            return "DOUBLE"
        return "STRUCT<" if token == "OBJECT<" else "STRING"

    return _UNSTORABLE.sub(replace_token, nested_type)


def apply_inferred_schema(messages: DataFrame, fields: DataFrame) -> DataFrame:
    """Parse the JSON objects into one typed column per field from ``infer_fields``.

    Raises ``ValueError`` if the schema is too large to store. If there are no fields, returns the
    raw messages. Field names that differ only in case require a case-sensitive session.
    """
    (size,) = fields.agg(F.sum(length(concat_ws(" ", *fields.columns)))).first()
    if size and size > MAX_SCHEMA_CHARACTERS:
        raise ValueError(
            f"the inferred schema takes {size} characters; are data sent as names?"
        )
    schema = {
        name: _to_parquet_type(nested_type) if dtype in ("array", "struct") else dtype
        for name, dtype, _, nested_type in sorted(fields.collect())
    }
    parsed = compute_once(messages, typed=parse_json_object(col("value"), schema))
    columns = [col("typed")[name].alias(name) for name in schema]
    fallback_columns = [col("value").alias(WHOLE_MESSAGE)]
    return parsed.filter(col("typed").isNotNull()).select(
        *(columns or fallback_columns)
    )
