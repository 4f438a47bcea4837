"""Test column expressions on literal edge cases. The malformed JSON and CSV are synthetic."""

import csv
import json
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit

from tests import brute_force
from tradeloom.functions import (
    encoding,
    json_values,
    numbers,
    text,
    timestamps,
    vectors,
)
from tradeloom.operators.sampling import draw_count
from tradeloom.operators.symbols import is_clean


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each dictionary key to its value."""

    def assert_cases(column_fn, cases: dict) -> None:
        input_df = spark.createDataFrame(pa.table({"x": list(cases)}))
        outputs = input_df.select(column_fn(col("x"))).toArrow().column(0).to_pylist()
        assert dict(zip(cases, outputs)) == cases

    return assert_cases


def random_texts(alphabet: str, max_length: int, count: int = 3000) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def test_weight_text_for_known_inputs(check):
    weights = {"USD": "0.85083068", "GBP": "0.71066080", "d": "0.100", "oThEr": "0."}
    check(encoding.weight_text, weights | {"": "0.00000000001", None: "0.00000000001"})


def test_codes_and_ids_use_utf16_code_units(check):
    texts = random_texts("AOz09 .é\xff\x00\t\nĀ中￿\U0001f4b9", 6)
    texts += [chr(code_unit) for code_unit in range(300)] + [
        "OTHERS",
        "OTHER\n",
        "x" * 5000,
    ]
    codes = {value: brute_force.code(value) for value in texts}
    check(encoding.code, codes)
    ids = {value: float(code) if code else None for value, code in codes.items()}
    check(encoding.numeric_id, ids)


def test_currency_buckets(check):
    check(
        encoding.currency_bucket,
        {"GBp": "GBP", "JPY": "OTHER", " USD": "OTHER", None: "OTHER"},
    )
    check(
        lambda c: encoding.currency_bucket(c, ["JPY"]), {"jpy": "JPY", "USD": "OTHER"}
    )


def test_to_number_accepts_only_finite_decimals(check):
    texts = random_texts("0019.eE+- \tdx", 6) + [
        "NaN",
        "Infinity",
        "inf",
        "1e309",
        "0,85",
        "٣",
    ]
    check(numbers.to_number, {value: brute_force.number(value) for value in texts})


def test_floor_div_rounds_toward_negative_infinity(check):
    check(
        lambda n: numbers.floor_div(n, 1000),
        {n: n // 1000 for n in (-1001, -1, 0, 2**62 - 1)},
    )


def test_json_parsing_requires_a_single_well_formed_value(check):
    objects = ["{}", ' {"a":1}\n', '{"a":1,"a":2}', '{"a":[{"b":null}]}']
    non_objects = ["null", "1", '""', '"x"', "[]", '[{"a":1}]', '[{"a":1,"a":2}]']
    malformed = [None, "", " ", "{", "{} x", "{}{}", "{},{}", "{}]"]
    malformed += ["{'a':1}", '{"a":NaN}', '{"a":1,}']
    check(
        json_values.is_json,
        dict.fromkeys(objects + non_objects, True) | dict.fromkeys(malformed, False),
    )
    is_object = dict.fromkeys(objects, True) | dict.fromkeys(
        non_objects + malformed, False
    )
    check(
        lambda c: json_values.parse_json_object(c, {"a": "string"}).isNotNull(),
        is_object,
    )
    check(lambda c: json_values.parse_json_map(c).isNotNull(), is_object)


def test_fuzzed_json_validation_matches_strict_parser(check):
    valid_json = '{"a":"x","b":{"c":[1.5,{"d":null}],"e":"\\n"},"f":true}'
    rng, cases = random.Random(5), {}
    for _ in range(20_000):
        start = rng.randrange(len(valid_json))
        mutation = "".join(rng.choices('{}[]",:\\\t 1x', k=rng.randint(0, 2)))
        value = valid_json[:start] + mutation + valid_json[start + rng.randint(0, 3) :]
        try:
            cases[value] = isinstance(json.loads(value), dict)
        except ValueError:
            cases[value] = False
    check(json_values.is_json, cases)
    check(lambda c: json_values.parse_json_map(c).isNotNull(), cases)
    for fields in ({"f": "string"}, {"a": "string", "b": "variant"}):
        check(lambda c: json_values.parse_json_object(c, fields).isNotNull(), cases)


def test_json_type_inference(check):
    def infer_type(value):
        document = concat(lit('{"a":'), value, lit("}"))
        return json_values.json_type(
            json_values.parse_json_object(document, {"a": "variant"})["a"]
        )

    cases = {
        "1": "bigint",
        "1.0": "double",
        "1e2": "double",
        str(2**63): "double",
        '"1"': "string",
    }
    check(
        infer_type,
        cases | {"true": "boolean", "[]": "array", "{}": "struct", "null": None},
    )


def test_csv_fields_match_strict_reader(check):
    def parse_line(line: str):
        try:
            return [field or None for field in next(csv.reader([line], strict=True))]
        except csv.Error:
            return None

    check(
        text.csv_fields,
        {line: parse_line(line) for line in random_texts('a, ""', 9) if line},
    )


def test_only_trailing_empty_tokens_are_dropped(check):
    cases = {
        None: None,
        "": None,
        ",,": None,
        " ": [" "],
        ",a,,b,,": ["", "a", "", "b"],
    }
    check(text.tokens, cases)


def test_only_first_word_is_capitalised(check):
    check(text.capitalise, {"mutual FUND": "Mutual fund", "é": "É", "": "", None: None})


def test_symbol_line_validation(check):
    valid = ["T\tA&B Inc.\tXYZ", "(a-b) "]
    invalid = ["", "3M", "A\t\tB", "A\t", "a,b", "é", "a*b"]
    check(is_clean, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False))


def test_draw_counts(check):
    check(
        draw_count,
        {1: 0, 2: 1, 70: 52, 139: 104, 140: 70, 259: 129, 260: 130, 10**15: 130},
    )


def test_timestamp_functions_use_utc(check):
    end_of_day = datetime(2024, 11, 3, 23, 59, 59, 999999, tzinfo=UTC)
    midnight = datetime(2024, 11, 4, tzinfo=UTC)
    check(timestamps.iso_millis, {end_of_day: "2024-11-03T23:59:59.999Z", None: None})
    check(
        timestamps.utc_date, {end_of_day: end_of_day.date(), midnight: midnight.date()}
    )
    check(
        timestamps.batch_end,
        {end_of_day: midnight, midnight: midnight.replace(second=5)},
    )


def test_vector_text_round_trip(check):
    cases = {"[0.1,1.0E-11,-3,1e300]": [0.1, 1e-11, -3.0, 1e300], "[1,2,3]": None}

    def round_trip(line):
        return vectors.parse_vector(
            vectors.format_vector(vectors.parse_vector(line, 4)), 4
        )

    check(round_trip, cases)
