"""Test the raw message archive and size-based rate limiting. All messages are synthetic."""

import json
import random
from collections import defaultdict

import pytest

from tests.support import (
    assert_same_rows,
    append_to_table,
    failing_write,
    message,
    collect_records,
    trade_json,
)
from tradeloom.cli import main
from tradeloom.operators.open_fields import read_fields
from tradeloom.plans import streams
from tradeloom.sources import admission
from tradeloom.sources.tables import read_parquet
from tradeloom.sources.topics import read_topic_stream
from tradeloom.streaming.archiving import TradeArchive, WholeMessageArchive

# Maps each JSON object to its expected column values, omitting null, zero and empty values.
JSON_OBJECT_CASES = {
    " {\n} ": {},
    '{"desk": 1, "desk": "a\\u00e9\\n", "Desk": 2}': {
        "filled": 2,
        "new_fields": ["Desk", "desk"],
        "desk_text": "aé\n",
    },
    '{"volume": 7, "volume": null}': {},
    '{"volume": "7"}': {"filled": 1, "volume_text": "7"},
    f'{{"volume": {10**40}}}': {"filled": 1, "volume_number": 1e40},
    '{"origin": {"price": "1", "price": 2.5e0}}': {
        "filled": 1,
        "new_fields": ["origin"],
        "origin_price": 2.5,
    },
    '{"origin": [{"price": 1}], "amended": "true", "tags": ["a", null], "note": 1}': {
        "filled": 4,
        "new_fields": ["amended", "note", "origin", "tags"],
    },
    '{"tags": ["a", ""], "amended": true, "": 0, "\\ud83d\\udcb9": 1, "\\uff21": 1}': {
        "filled": 5,
        "new_fields": ["", "amended", "tags", "Ａ", "\U0001f4b9"],
        "amended": True,
        "tags": ["a", ""],
    },
    '{"tags": ["a", 1]}': {"filled": 1, "new_fields": ["tags"]},
    '{"tags": "[\\"a\\"]"}': {"filled": 1, "new_fields": ["tags"]},
}
OTHERS = {
    "[{}]": "not_object",
    "null": "not_object",
    " ": "malformed",
    "{} {}": "malformed",
    "{},{}": "malformed",
    '{},"x"]': "malformed",
    '{"a": NaN}': "malformed",
    "{'a': 1}": "malformed",
    '{"a": "cut': "malformed",
}


def test_columns_are_strictly_typed_and_invalid_messages_are_rejected(spark, tmp_path):
    values = [*JSON_OBJECT_CASES, *OTHERS, None, ""]
    append_to_table(
        tmp_path, "messages", [message(i, value) for i, value in enumerate(values)]
    )
    result_df = streams.archive_evolving_fields(spark, str(tmp_path), f"{tmp_path}/out")
    rows = collect_records(result_df.orderBy("message_id").drop("message_id"))
    assert [{name: value for name, value in row.items() if value} for row in rows] == [
        *JSON_OBJECT_CASES.values()
    ]
    rejects_df = WholeMessageArchive(spark, f"{tmp_path}/out").rejects()
    assert dict(rejects_df.select("value", "reason").collect()) == OTHERS


def test_schema_evolves_without_rewriting_existing_files(spark, tmp_path):
    payloads = [
        {"venue": 7, "Venue": 8},
        {"venue": {"hall": "B", "a.b": [1]}, "fee": 0.25},
    ]
    payloads.append({"fee": []})
    for i, payload in enumerate(payloads):
        log_path = append_to_table(
            tmp_path, "messages", [message(i, json.dumps(payload), 86_400 * i)]
        )
    job = WholeMessageArchive(spark, f"{tmp_path}/out")
    stream = read_topic_stream(spark, log_path, per_trigger=1)
    with failing_write("rejects/revision=2"):
        job.run(stream)
    existing_files = set(tmp_path.glob("out/archive/**/part*"))
    objects_df = job.run(stream).objects()
    assert len(existing_files) == 2 and existing_files < set(
        tmp_path.glob("out/archive/**/part*")
    )
    field_specs = {
        "venue": ("$.venue", "integer"),
        "hall": ("$.venue.hall", "text"),
        "odd": ("$.venue['a.b']", "json"),
        "fee": ("$.fee", "number"),
        "fees": ("$.fee", "texts"),
    }
    assert_same_rows(
        collect_records(objects_df.select(read_fields(field_specs))),
        [
            (7, None, None, None, None),
            (None, "B", "[1]", 0.25, None),
            (None, None, None, None, []),
        ],
    )
    payloads_df = objects_df.orderBy("message_id").select(
        read_fields({"all": ("$", "json")})
    )
    assert [json.loads(row.all) for row in payloads_df.collect()] == payloads
    with pytest.raises(ValueError, match="date"):
        read_fields({"day": ("$.day", "date")})


def test_report_with_all_fields_writes_archive_readable_as_trade_legs(
    spark, tables, tmp_path
):
    main(
        f"report --source {tables}/messages.parquet --topics trades --tables {tables} --all-fields "
        f"--sink {tmp_path}/topics --folder {tmp_path}/job --archive {tmp_path}/whole".split()
    )
    streams.archive_trades(spark, tables, f"{tmp_path}/typed")
    raw_rows, typed_rows = (
        collect_records(read_parquet(spark, f"{tmp_path}/{name}/archive", "trade_legs"))
        for name in ("whole", "typed")
    )
    assert_same_rows(raw_rows, typed_rows)
    assert (
        WholeMessageArchive(spark, f"{tmp_path}/whole").objects().count()
        > len(typed_rows)
        > 0
    )


@pytest.mark.parametrize("kind", [TradeArchive, WholeMessageArchive])
def test_backlog_of_mixed_size_files_is_archived_in_size_limited_batches(
    spark, tmp_path, kind
):
    rng, max_bytes = random.Random(0), 60_000
    lengths = [2_000, 20_000, 1_000, 9_000, 90_000, 3_000, 15_000, 500]
    for message_id, length in enumerate(lengths):
        value = trade_json(note=rng.randbytes(length).hex())
        log_path = append_to_table(tmp_path, "messages", [message(message_id, value)])
    file_sizes = [
        path.stat().st_size for path in sorted(tmp_path.glob("messages.parquet/*"))
    ]
    job = kind(spark, f"{tmp_path}/out").run(
        read_topic_stream(spark, log_path, max_bytes=max_bytes)
    )
    sizes_by_batch = defaultdict(list)
    for row in (
        spark.read.parquet(job.archive).select("message_id", "delivery").collect()
    ):
        sizes_by_batch[row.delivery].append(file_sizes[row.message_id])
    assert sorted(
        size for sizes in sizes_by_batch.values() for size in sizes
    ) == sorted(file_sizes)
    assert all(
        sum(sizes) <= max_bytes or sizes == [max(file_sizes)]
        for sizes in sizes_by_batch.values()
    )
    assert 2 < len(sizes_by_batch) < len(lengths)


def test_rate_limit_defaults_overrides_and_validation(spark):
    default_limit = admission.kafka_rate_limit_options(spark)["maxOffsetsPerTrigger"]
    assert default_limit == 65_536 * spark.sparkContext.defaultParallelism
    assert (
        admission.kafka_rate_limit_options(spark, max_bytes=10 << 10)[
            "maxOffsetsPerTrigger"
        ]
        == 10
    )
    assert admission.kafka_rate_limit_options(spark, 3)["maxOffsetsPerTrigger"] == 3
    for limits in ((1, 1), (None, 0)):
        with pytest.raises(ValueError, match="one positive limit"):
            admission.file_rate_limit_options(spark, *limits)
