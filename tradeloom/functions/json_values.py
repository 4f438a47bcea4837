"""Strict JSON parsing and strictly typed accessors for the parsed values."""

import math
import re
import secrets
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    concat,
    element_at,
    expr,
    forall,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    substring,
    to_json,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    zip_with,
)

from tradeloom.schemas import to_ddl

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Spark stops reading after the first JSON value and ignores trailing content. Parsing
# "[<text>,<end marker>]" instead verifies that the text is exactly one value. The marker
# is random, so the input cannot spoof it.
_END_KEY = f"end_{secrets.token_hex(8)}"
_END_MARKER = f'{{"{_END_KEY}":true}}'

# Spark config that makes variant parsing keep the last value of a duplicate key.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Maps the prefix of a variant's type name to its JSON type.
_TYPE_MAP_SQL = """map(
    'STR', 'string', 'BIG', 'bigint', 'DEC', 'double', 'DOU', 'double',
    'BOO', 'boolean', 'ARR', 'array', 'OBJ', 'struct'
)"""

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_STRING_PREFIX = "s"

_PLAIN_TEXT = r'"[^"\\\x00-\x1F]*"'
_PLAIN_NUMBER = r"-?(?:0|[1-9][0-9]{0,39})(?:\.[0-9]{1,40})?(?:[eE][-+]?[0-9]{1,3})?"
_PLAIN_MEMBER = f"{_PLAIN_TEXT}: ?(?:{_PLAIN_TEXT}|{_PLAIN_NUMBER}|null|true|false)"
_PLAIN_OBJECT = rf"\A\{{{_PLAIN_MEMBER}(?:, ?{_PLAIN_MEMBER})*\}}\z"
# A decimal within these length limits cannot overflow or underflow a double.
_UNSIGNED = r"[0-9]{1,40}(?:\.[0-9]{0,250})?"
_PLAIN_DECIMAL = rf'\A ?(?:"{_UNSIGNED}"|{_UNSIGNED})\z'
_MAX_PLAIN_BYTES = 8_192


def _parse_with_end_marker(
    text: Column, data_type: str, handler: Callable[[Column, Column], Column]
) -> Column:
    """Parse the text and call ``handler`` with ``[value, end marker]`` and a success flag."""
    wrapped = concat(lit('{"items":['), text, lit(f",{_END_MARKER}]}}"))
    parsed = from_json(
        wrapped, f"items array<{data_type}>, error string", _STRICT_OPTIONS
    )
    # Bind the result to a lambda argument so that repeated references do not reparse the text.
    return transform(array(parsed), lambda p: handler(p["items"], p["error"].isNull()))[
        0
    ]


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value of any type."""

    def validate(items: Column, parsed_ok: Column) -> Column:
        return parsed_ok & (size(items) == 2) & (get(items, 1) == _END_MARKER)

    return _parse_with_end_marker(text, "string", validate).eqNullSafe(True)


def _is_single_value(items: Column) -> Column:
    return (size(items) == 2) & get(items, 1)[_END_KEY].isNotNull()


def _parse_single_object(
    text: Column, data_type: str, fallback: Column | None = None
) -> Column:
    def extract_object(items: Column, parsed_ok: Column) -> Column:
        is_single = _is_single_value(items)
        # Spark keeps parsing after a field error, whether a type mismatch or malformed syntax.
        recovered = when(is_single, get(items, 0)) if fallback is None else fallback
        is_object = text.rlike(r"\A\s*\{") & is_json(text)
        return when(parsed_ok & is_single, get(items, 0)).when(is_object, recovered)

    return _parse_with_end_marker(text, data_type, extract_object)


def _parse_fallback(
    text: Column,
    schema: str,
    marked_schema: str,
    build_result: Callable[[Column, Column], Column],
) -> Column:
    """Parse valid JSON that variants cannot represent, such as nested objects with duplicate keys.

    Parses as strings twice, once with every string and key prefixed, to tell ``"1"`` from ``1``.
    """
    marked = regexp_replace(text, f'"({_STRING[1:]})', f'"{_STRING_PREFIX}$1')
    parsed_pair = struct(
        from_json(text, schema).alias("a"), from_json(marked, marked_schema).alias("b")
    )
    return transform(
        array(parsed_pair), lambda pair: build_result(pair["a"], pair["b"])
    )[0]


def _as_variant(value: Column, marked: Column) -> Column:
    """Convert a ``_parse_fallback`` value to a variant; unsupported containers become empty."""
    empty_json = when(value.startswith("{"), "{}").when(value.startswith("["), "[]")
    parsed = coalesce(try_parse_json(value), try_parse_json(empty_json))
    return when(marked.startswith(_STRING_PREFIX), value.cast("variant")).otherwise(
        parsed
    )


def parse_json_object(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse ``fields`` into a typed struct; return null unless the text is exactly one JSON object.

    A ``string`` field accepts any value, storing non-strings as JSON text. A ``variant`` field
    preserves the JSON type for the accessors below. Unlisted fields are not materialised.
    """
    fields = {**fields, _END_KEY: "string"}
    variant_fields = [
        name for name, data_type in fields.items() if data_type == "variant"
    ]
    if not variant_fields:
        return _parse_single_object(text, f"struct<{to_ddl(fields)}>")

    def build_struct(unmarked: Column, marked: Column) -> Column:
        raw_values = array(*(unmarked[name] for name in variant_fields))
        marked_values = array(
            *(marked[_STRING_PREFIX + name] for name in variant_fields)
        )

        def merge_fields(values: Column) -> Column:
            variants = {name: values[i] for i, name in enumerate(variant_fields)}
            return struct(
                *(
                    (variants[n] if n in variants else unmarked[n]).alias(n)
                    for n in fields
                )
            )

        return transform(
            array(zip_with(raw_values, marked_values, _as_variant)), merge_fields
        )[0]

    string_schema = to_ddl(fields | dict.fromkeys(variant_fields, "string"))
    marked_schema = to_ddl({_STRING_PREFIX + name: "string" for name in variant_fields})
    return _parse_single_object(
        text,
        f"struct<{to_ddl(fields)}>",
        _parse_fallback(text, string_schema, marked_schema, build_struct),
    )


def extract_plain_decimals(text: Column, field_names: Sequence[str]) -> Column:
    """Extract fields of a plain JSON object as an array of doubles, faster than a full parse.

    A plain object is short, flat and on one line, has no escapes, and contains each requested field
    once as an unsigned decimal, optionally quoted. Any other text returns null and should be
    handled by ``parse_json_object``.
    """
    keys = [f'"{name}":' for name in field_names]

    def extract_batch(texts: pa.Array) -> pa.Array:
        plain_objects = pc.if_else(
            pc.match_substring_regex(texts, _PLAIN_OBJECT), texts, None
        )
        # This also splits on commas inside strings, but those fragments never start with a key.
        fragments = pc.split_pattern(plain_objects, ",")
        members = pc.ascii_trim(fragments.flatten(), "{ }")
        row_indices = pc.list_parent_indices(fragments)
        rows = np.full((len(texts), len(keys)), np.nan)
        for column, key in zip(rows.T, keys):
            match_indices = pc.indices_nonzero(pc.starts_with(members, key))
            raw_values = pc.utf8_slice_codeunits(members.take(match_indices), len(key))
            decimals = pc.if_else(
                pc.match_substring_regex(raw_values, _PLAIN_DECIMAL), raw_values, None
            )
            numbers = pc.ascii_trim(decimals, ' "').cast(pa.float64())
            matched_rows = row_indices.take(match_indices).to_numpy()
            column[matched_rows] = numbers.to_numpy(zero_copy_only=False)
            column[np.bincount(matched_rows, minlength=len(texts)) > 1] = np.nan
        offsets = np.arange(0, rows.size + 1, len(keys), np.int32)
        return pa.ListArray.from_arrays(
            offsets, rows.ravel(), mask=pa.array(np.isnan(rows).any(1))
        )

    short_text = when(octet_length(text) <= _MAX_PLAIN_BYTES, text)
    return arrow_udf(extract_batch, "array<double>")(short_text)


def parse_json_record(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse like ``parse_json_object``, for ``string``, ``double`` and ``bigint`` fields.

    An incompatible value becomes null in a ``bigint`` field and non-finite in a ``double`` field.
    Only records with such a value fall back to the slower variant path.
    """
    fields = {**fields, _END_KEY: "string"}
    variant_overrides = {
        name: "variant" for name, data_type in fields.items() if data_type != "string"
    }

    def cast_field(raw_value: Column, data_type: str) -> Column:
        if data_type == "double":
            return coalesce(
                json_number(raw_value),
                when(raw_value.cast("string").isNotNull(), math.nan),
            )
        return json_integer(raw_value) if data_type == "bigint" else raw_value

    def cast_record(parsed: Column) -> Column:
        record = struct(
            *(
                cast_field(parsed[name], data_type).alias(name)
                for name, data_type in fields.items()
            )
        )
        return when(parsed.isNotNull(), record)

    def extract_record(items: Column, parsed_ok: Column) -> Column:
        return when(parsed_ok & _is_single_value(items), get(items, 0))

    fallback = transform(
        array(parse_json_object(text, fields | variant_overrides)), cast_record
    )[0]
    return coalesce(
        _parse_with_end_marker(text, f"struct<{to_ddl(fields)}>", extract_record),
        fallback,
    )


def parse_json_map(text: Column) -> Column:
    """Parse the text into a map of variants; return null unless it is exactly one JSON object."""

    def build_map(unmarked: Column, marked: Column) -> Column:
        keys = reverse(map_keys(unmarked))
        values = map(map_values, (unmarked, marked))
        variants = reverse(zip_with(*values, _as_variant))
        return transform_values(
            unmarked,
            lambda key, _: element_at(variants, array_position(keys, key).cast("int")),
        )

    string_schema = "map<string, string>"
    return _parse_single_object(
        text,
        "map<string, variant>",
        _parse_fallback(text, string_schema, string_schema, build_map),
    )


def parse_json_variant(text: Column) -> Column:
    """Parse the text into a variant; return null unless it is exactly one JSON value.

    Duplicate keys also produce null unless the session sets ``ALLOW_DUPLICATE_KEYS_CONF``.
    """

    def extract_value(items: Column) -> Column:
        is_single = try_variant_get(items, "$[1]", "string") == _END_KEY
        return when(is_single, variant_get(items, "$[0]", "variant"))

    wrapped = concat(lit("["), text, lit(f',"{_END_KEY}"]'))
    return transform(array(try_parse_json(wrapped)), extract_value)[0]


def json_type(value: Column) -> Column:
    """Return a variant's type name, or null for a null value.

    The name is ``string``, ``bigint``, ``double``, ``boolean``, ``array`` or ``struct``.
    """
    return try_element_at(
        expr(_TYPE_MAP_SQL), substring(schema_of_variant(value), 1, 3)
    )


def json_text(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_texts(value: Column) -> Column:
    """Return a variant's elements if it is a JSON array of only strings, otherwise null."""
    elements = value.try_cast("array<variant>")
    all_strings = forall(
        elements, lambda element: schema_of_variant(element) == "STRING"
    )
    return when(all_strings, value.try_cast("array<string>"))


def json_boolean(value: Column) -> Column:
    """Return a variant's value if it is a JSON boolean, otherwise null."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_integer(value: Column) -> Column:
    """Return a variant's value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", to_json(value).try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Return a variant's value if it is a JSON number that fits in a double, otherwise null."""
    # Only such numbers serialise to unquoted digits. This is also faster than casting the variant.
    return to_json(value).try_cast("double")


def concat_json_values(document: Column, key: str) -> Column:
    """Concatenate the scalar values of ``key`` at any depth of valid JSON, in document order."""
    # The second alternative consumes other strings, so their contents never match as a key.
    pattern = rf'"{key}"\s*:\s*({_STRING}|true|false|[-0-9][-+.0-9eE]*+)|{_STRING}'
    values = regexp_extract_all(document, lit(pattern), 1)
    unquoted = transform(values, lambda value: regexp_replace(value, r'\A"|"\z', ""))
    json_array = concat(lit('["'), array_join(unquoted, ""), lit('"]'))
    return get(from_json(json_array, "array<string>"), 0)
