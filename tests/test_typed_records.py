"""Test that schema-based and variant parsing give the same numbers, using synthetic messages."""

from pyspark.sql.functions import col, isnotnull, isnull

from tests.support import ABSENT, frame, message, trade_json
from tradeloom.functions.json_values import json_integer, json_number, parse_json_record
from tradeloom.operators.messages import parse_and_validate_messages, with_features


def test_parse_json_record_enforces_numeric_types(spark):
    values = ['{"a":1.5,"b":2}', '{"a":1,"b":2.5}', '{"a":1} x']
    df = frame(spark, "messages", [message(n, value) for n, value in enumerate(values)])
    parsed_df = df.select(
        "message_id", parse_json_record(df["value"], {"a": "double", "b": "bigint"})
    )
    rows = {
        message_id: record and (record.a, record.b)
        for message_id, record in parsed_df.collect()
    }
    assert rows == {0: (1.5, 2), 1: (1.0, None), 2: None}


def test_validation_matches_variant_parsing_for_numeric_edge_cases(spark):
    parsers = {"price": json_number, "max_bank": json_number, "volume": json_integer}
    cases = [
        "0",
        "-0",
        "-0.0",
        "1.0",
        "1e2",
        "1e999",
        "-1e999",
        "1e-999",
        "8.511211210111403e+40",
    ]
    cases += [
        str(n) for n in (2**53 + 1, 2**63 - 1, 2**63, -(2**63), 10**45)
    ] + ["0." + "3" * 50]
    cases += [
        "null",
        "true",
        '""',
        '"1"',
        '"NaN"',
        '"Infinity"',
        "NaN",
        "[1]",
        '{"a":1,"a":2}',
    ]
    values = [
        f'{trade_json(**{name: first_value})[:-1]}, "{name}": {value}}}'
        for name in parsers
        for value in cases
        for first_value in (ABSENT, 7, "x")
    ]
    df = frame(spark, "messages", [message(n, value) for n, value in enumerate(values)])
    typed_df = parse_and_validate_messages(df).select(
        "message_id", isnull("reason"), *parsers
    )
    numeric_cols = (parse(col("trade")[name]) for name, parse in parsers.items())
    variant_df = with_features(df, variants=list(parsers))
    expected_df = variant_df.select("message_id", isnotnull("features"), *numeric_cols)
    assert sorted(map(tuple, typed_df.collect())) == sorted(
        map(tuple, expected_df.collect())
    )
