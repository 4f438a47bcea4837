"""Test that leg publishing and feature extraction avoid redundant work, using synthetic data."""

import random

from tests.support import ABSENT, frame, message, trade_json
from tests.test_releases import Desk
from tradeloom.functions.json_values import extract_plain_decimals
from tradeloom.operators.messages import REQUIRED_FIELDS, with_features


def test_ids_are_deduplicated_before_shuffle_and_stored_once_in_state(spark, tmp_path):
    desk = Desk(spark, tmp_path)
    (query,) = desk.knowing(1, 2, 3).start(desk.executions(*[1] * 500, 2, 3))
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        3,
        0,
    )
    assert desk.sent() == [1, 2, 3]


def test_fast_path_extracts_decimals_without_json_parsing(spark):
    payloads = [
        trade_json(["0.", 0.5, "007", "0.25"], country="Isles, {Made up}"),
        "{}",
        None,
    ]
    messages_df = frame(
        spark, "messages", [message(i, payload) for i, payload in enumerate(payloads)]
    )
    result = messages_df.select(
        "message_id", extract_plain_decimals(messages_df["value"], REQUIRED_FIELDS)
    )
    assert dict(result.collect()) == {0: [12.5, 0.0, 0.5, 7.0, 0.25], 1: None, 2: None}


def test_fast_path_features_match_full_json_parse(spark):
    edge_cases = [
        ABSENT,
        None,
        "",
        " 1",
        "0,85",
        "1}",
        "NaN",
        "1e2",
        -0.0,
        -3,
        1e99,
        True,
        [1],
        "9" * 400,
    ]
    payloads = [
        trade_json(**{name: value}) for name in REQUIRED_FIELDS for value in edge_cases
    ]
    valid_json, rng = trade_json(), random.Random(3)
    suffixes = [
        '"price": null',
        '"party_weight": "0.1"',
        '"x": {"a": 1, "party_weight": "0.1"}',
    ]
    payloads += [None, "", *(f"{valid_json[:-1]}, {suffix}}}" for suffix in suffixes)]
    for _ in range(10_000):
        start = rng.randrange(len(valid_json))
        mutation = "".join(rng.choices('{}[]",:\\\t\n 01.-eé', k=rng.randint(0, 2)))
        payloads.append(
            valid_json[:start] + mutation + valid_json[start + rng.randint(0, 3) :]
        )
    messages_df = frame(
        spark, "messages", [message(i, payload) for i, payload in enumerate(payloads)]
    )
    fast_path_features, parsed_features = (
        dict(
            with_features(messages_df, text_fields)
            .select("message_id", "features")
            .collect()
        )
        for text_fields in ((), REQUIRED_FIELDS)
    )
    assert fast_path_features == parsed_features
