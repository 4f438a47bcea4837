"""Parse JSON trade messages into typed rows, feature vectors, rejects and violations.

Everything here is a projection or a filter, so it runs on tables and streams without a shuffle.
Each operator parses a message once and builds only the fields it needs.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    inline,
    is_variant_null,
    lit,
    struct,
    transform,
    variant_get,
    when,
)

from tradeloom.functions.json_values import (
    is_json,
    json_integer,
    json_type,
    json_number,
    parse_json_object,
    parse_json_record,
    json_text,
    extract_plain_decimals,
)
from tradeloom.functions.numbers import finite_or_null, parse_decimal, to_number
from tradeloom.functions.text import has_text
from tradeloom.functions.timestamps import parse_date, parse_instant
from tradeloom.operators.features import (
    attach_vector,
    encode_weights,
    drop_null_vectors,
)
from tradeloom.operators.relational import compute_once
from tradeloom.schemas import (
    BUY,
    FEATURE_WEIGHTS,
    FEATURES,
    OPTIONAL_TRADE_FIELDS,
    SELL,
    TRADE_FIELDS,
    WEIGHT_FIELDS,
    WIRE_FIELDS,
)

REQUIRED_FIELDS = ("price", *FEATURE_WEIGHTS)
REJECT_SCHEMA = "message_id bigint, topic string, arrival_time timestamp, reason string, value string"

_NUMBER_READERS = {"double": json_number, "bigint": json_integer}
_TIME_READERS = {"date": parse_date, "timestamp": parse_instant}
_NUMBER_FIELDS = [
    name for name, dtype in WIRE_FIELDS.items() if dtype in _NUMBER_READERS
]
_RECORD_FIELDS = dict.fromkeys(WIRE_FIELDS, "string") | {
    n: WIRE_FIELDS[n] for n in _NUMBER_FIELDS
}


def drop_empty_messages(messages: DataFrame) -> DataFrame:
    """Drop messages whose value is null or zero-length."""
    return messages.filter(has_text(F.col("value")))


def _trade_struct(string_fields: Iterable[str], variants: Iterable[str]) -> Column:
    fields = {
        **dict.fromkeys(string_fields, "string"),
        **dict.fromkeys(variants, "variant"),
    }
    return parse_json_object(F.col("value"), fields)


def parse_json_trades(
    messages: DataFrame, string_fields: Iterable[str] = (), variants: Iterable[str] = ()
) -> DataFrame:
    """Parse the given fields into a ``trade`` struct, keeping only JSON object messages."""
    parsed = compute_once(messages, trade=_trade_struct(string_fields, variants))
    return parsed.filter(F.col("trade").isNotNull())


def _vector(trade: Column) -> Column:
    weights = array(*(parse_decimal(trade[name]) for name in FEATURE_WEIGHTS))
    return when(trade["price"].cast("string").isNotNull(), weights)


def _attach_features(parsed: DataFrame) -> DataFrame:
    return attach_vector(parsed, _vector(F.col("trade")))


def with_features(
    messages: DataFrame, string_fields: Iterable[str] = (), variants: Iterable[str] = ()
) -> DataFrame:
    """Add the ``trade`` struct and ``features`` vector to every message, or null if unavailable.

    Features require a JSON object with a price and four numeric feature weights.
    """
    trade = _trade_struct([*REQUIRED_FIELDS, *string_fields], variants)
    parsed = messages.withColumn("trade", trade)
    if string_fields or variants:
        return _attach_features(parsed)
    # Unless the caller uses ``trade``, JSON is only parsed when the plain-decimal fast path fails.
    fast_path = F.slice(
        extract_plain_decimals(F.col("value"), REQUIRED_FIELDS), 2, len(FEATURE_WEIGHTS)
    )
    return attach_vector(
        parsed, coalesce(fast_path, transform(array(trade), _vector)[0])
    )


def message_vectors(messages: DataFrame) -> DataFrame:
    """Return ``message_id``, ``arrival_time`` and ``features`` for messages with a vector."""
    return drop_null_vectors(with_features(messages)).select(
        "message_id", "arrival_time", "features"
    )


def _reject_reason() -> Column:
    """Return the first applicable reject reason for a ``with_features`` row with null features."""
    value, trade = F.col("value"), F.col("trade")
    null_checks = (trade[name].cast("string").isNull() for name in REQUIRED_FIELDS)
    return (
        when(~has_text(value), "empty")
        .when(trade.isNull(), when(is_json(value), "not_object").otherwise("malformed"))
        .when(reduce(or_, null_checks), "missing_field")
        .otherwise("bad_weight")
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return messages without a feature vector, each with the first applicable ``reason``."""
    rejected = with_features(messages, REQUIRED_FIELDS).filter(
        F.col("features").isNull()
    )
    reason = _reject_reason().alias("reason")
    return rejected.select("message_id", "topic", "arrival_time", reason, "value")


def _typed_fields(numbers: Mapping[str, Callable] = _NUMBER_READERS) -> list[Column]:
    def parse_field(name: str, dtype: str) -> Column:
        reader = (
            to_number if name in WEIGHT_FIELDS else (numbers | _TIME_READERS).get(dtype)
        )
        raw_value = F.col("trade")[name]
        return (reader(raw_value) if reader else raw_value).alias(name)

    return [parse_field(name, dtype) for name, dtype in WIRE_FIELDS.items()]


def parse_and_validate_messages(messages: DataFrame) -> DataFrame:
    """Parse every message into typed wire fields, setting values of the wrong type to null.

    Messages without a feature vector also get a reject ``reason`` and keep their raw ``value``.
    """
    is_rejected = F.col("features").isNull()
    # Adding 0.0 normalises negative zero, matching variant behaviour.
    cols = dict(
        zip(
            WIRE_FIELDS,
            _typed_fields({"double": lambda col: finite_or_null(col) + 0.0}),
        )
    )
    for index, name in enumerate(FEATURE_WEIGHTS):
        cols[name] = coalesce(F.col("features")[index], cols[name]).alias(name)
    parsed = messages.withColumn(
        "trade", parse_json_record(F.col("value"), _RECORD_FIELDS)
    )
    return _attach_features(parsed).select(
        "message_id",
        "topic",
        "arrival_time",
        when(is_rejected, _reject_reason()).alias("reason"),
        when(is_rejected, F.col("value")).alias("value"),
        *cols.values(),
    )


def typed_trades(objects: DataFrame) -> DataFrame:
    """Parse the ``fields`` variant, keeping rows that ``parse_and_validate_messages`` accepts."""
    types = dict.fromkeys(WIRE_FIELDS, "string") | dict.fromkeys(
        _NUMBER_FIELDS, "variant"
    )
    cols = (
        variant_get("fields", f"$.{name}", dtype).alias(name)
        for name, dtype in types.items()
    )
    accepted = drop_null_vectors(
        _attach_features(objects.withColumn("trade", struct(*cols)))
    )
    return accepted.select("message_id", "arrival_time", *_typed_fields())


def repair_weights(rejects: DataFrame) -> DataFrame:
    """Parse rejected JSON objects as typed trades, re-encoding missing or invalid feature weights.

    ``status`` is ``no_price``, ``no_name`` if a name needed for encoding is not a JSON string, or
    ``replayed``. ``repaired`` lists the re-encoded weights, and is only set for ``replayed`` rows.
    """
    objects = rejects.filter(F.col("reason").isin("missing_field", "bad_weight"))
    parsed = compute_once(
        objects,
        trade=_trade_struct(WIRE_FIELDS, _NUMBER_FIELDS),
        names=_trade_struct((), FEATURES),
    )
    with_names = parsed.select(
        "message_id",
        "arrival_time",
        F.col("trade.price").cast("string").isNotNull().alias("has_price"),
        struct(*_typed_fields()).alias("sent"),
        *(json_text(F.col("names")[name]).alias(name) for name in FEATURES),
    )
    trade = F.col("sent")
    unrepairable = (
        trade[w].isNull() & F.col(n).isNull() for n, w in zip(FEATURES, FEATURE_WEIGHTS)
    )
    error = when(~F.col("has_price"), "no_price").when(
        reduce(or_, unrepairable), "no_name"
    )
    missing = array_compact(
        array(*(when(trade[w].isNull(), w) for w in FEATURE_WEIGHTS))
    )
    repaired_weights = {
        w: coalesce(trade[w], F.col(w).cast("double")) for w in FEATURE_WEIGHTS
    }
    return encode_weights(with_names, weights=FEATURE_WEIGHTS).select(
        "message_id",
        "arrival_time",
        coalesce(error, lit("replayed")).alias("status"),
        when(error.isNull(), missing).alias("repaired"),
        *(repaired_weights.get(name, trade[name]).alias(name) for name in WIRE_FIELDS),
    )


def _violation_type(name: str, dtype: str) -> Column:
    raw_value = F.col("trade")[name]
    text = raw_value.cast("string")
    if dtype in _TIME_READERS:
        has_valid_type = _TIME_READERS[dtype](text).isNotNull()
    elif dtype in _NUMBER_READERS:
        has_valid_type = json_type(raw_value).isin(*_NUMBER_READERS)
    else:
        has_valid_type = json_type(raw_value) == "string"
    is_missing = raw_value.isNull() | is_variant_null(raw_value)
    missing_violation = None if name in OPTIONAL_TRADE_FIELDS else "missing"
    violation = when(is_missing, missing_violation).when(~has_valid_type, "type")
    return (
        violation.when(~text.isin(BUY, SELL), "option") if name == "side" else violation
    )


def spec_violations(messages: DataFrame) -> DataFrame:
    """Return one row per JSON object and field that violates the trade specification.

    ``problem`` is ``missing`` for an absent or null required field, ``type`` for a value of the
    wrong type and ``option`` for a side other than buy or sell.
    """
    checks = (
        struct(lit(name).alias("field"), _violation_type(name, dtype).alias("problem"))
        for name, dtype in TRADE_FIELDS.items()
    )
    trades = parse_json_trades(messages, variants=TRADE_FIELDS)
    check_results = trades.select("message_id", inline(array(*checks)))
    return check_results.filter(F.col("problem").isNotNull())
