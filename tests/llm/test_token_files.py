"""Test token files against a reference tokenizer that encodes one full text at a time."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    load_reference_tokenizer,
    generate_text,
    tokenizer_path,
)
from tests.support import assert_same_rows, failing_write, collect_records
from tradeloom.llm import plans, token_counts, token_files
from tradeloom.llm.kernels import encoding

EDGE_CASE_CHARS = "ab Z'sll .1\n\t \u0085é  　 \x1c\x00\U0001f600"
SPECIAL_TOKEN = "<|endoftext|>"
TEXT_FRAGMENTS = st.lists(
    st.sampled_from([*EDGE_CASE_CHARS, SPECIAL_TOKEN, SPECIAL_TOKEN[:-1]]), max_size=30
)


def reference_digest(rows) -> list[tuple]:
    """Return (doc_id, start offset, token count, CRC32) for documents written in input order."""
    tokenizer = load_reference_tokenizer()
    digest = []
    start = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        digest.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    return digest


@pytest.fixture(scope="module", params=[False, True])
def encoders(request):
    tokenizer_json = Path(tokenizer_path()).read_text("utf-8")
    return [
        cls(tokenizer_json, request.param)
        for cls in (encoding.Encoder, encoding.PieceEncoder)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXT_FRAGMENTS.map("".join) | st.text(), min_size=1, max_size=5))
def test_cached_piece_encoding_matches_full_text_encoding(encoders, texts):
    expected, actual = (
        (*e.ids(pa.array(texts)), *e.spans(pa.array(texts))) for e in encoders
    )
    assert [array.tolist() for array in actual] == [
        array.tolist() for array in expected
    ]


def test_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_PIECES", 50)
    monkeypatch.setattr(encoding, "PIECES_PER_CALL", 7)
    for seed in range(4):
        texts = pa.array([generate_text(random.Random(seed), 200)])
        assert np.array_equal(*(encoder.ids(texts)[0] for encoder in encoders))
        assert len(encoders[1].pieces) <= 250


def test_round_trip_over_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(token_files, "DOCUMENTS_PER_BLOCK", 3)
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 500_000),
        *(generate_text(rng, 30) for _ in range(40)),
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    rows += [rows[4], rows[4], (None, "nameless")]
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    assert_same_rows(
        collect_records(plans.export_and_verify(corpus(spark, rows))),
        reference_digest(sorted_rows),
    )


@pytest.mark.parametrize(("as_text", "n_ids"), [(False, 5), (True, 10)])
def test_special_token_literal_encodes_to_one_id_unless_treated_as_text(
    spark, tmp_path, as_text, n_ids
):
    documents_df = corpus(spark, [f"a {SPECIAL_TOKEN} b"])
    manifest_df = token_files.write_token_files(
        documents_df, str(tmp_path), special_as_text=as_text
    )
    counts_df = token_counts.count_tokens(documents_df, special_as_text=as_text)
    assert manifest_df.first().n_tokens == counts_df.first().n_tokens + 1 == n_ids


@pytest.mark.parametrize(
    ("name", "end_id", "kind"),
    [("byte_bpe_50k.json", 0, "<u2"), ("word_bpe_49k.json", 2**31, "<u4")],
)
def test_token_files_can_be_memory_mapped(spark, tmp_path, name, end_id, kind):
    texts = [generate_text(random.Random(seed), seed) for seed in range(30)]
    options = {"tokenizer": tokenizer_path(name), "end_id": end_id, "n_shards": 4}
    manifest_df = token_files.write_token_files(
        corpus(spark, texts), f"{tmp_path}/a b", **options
    )
    tokenizer = load_reference_tokenizer(name)
    actual = []
    for shard in manifest_df.orderBy("shard").collect():
        assert (shard.document_base, shard.token_base) == (
            len(actual),
            sum(map(len, actual)),
        )
        ids = np.memmap(f"{tmp_path}/a b/{shard.name}.tokens", kind, "r")
        offsets = np.memmap(f"{tmp_path}/a b/{shard.name}.offsets", "<u8", "r")
        actual += [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert manifest_df.count() == 4
    assert actual == [
        [*tokenizer.encode(t, add_special_tokens=False).ids, end_id] for t in texts
    ]


def test_reader_ignores_files_from_failed_attempts(spark, tmp_path):
    token_files.write_token_files(corpus(spark, ["first"]), str(tmp_path))
    (tmp_path / "shard-000000-lost.tokens").write_bytes(
        b"made-up remains of a lost task"
    )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(corpus(spark, ["second", "third"]), str(tmp_path))
    assert token_files.read_token_files(spark, str(tmp_path)).count() == 1


def test_write_is_idempotent_and_rejects_changed_options(spark, tmp_path):
    documents_df = corpus(spark, ["first", "second", None]).withColumn(
        "rank", -col("doc_id")
    )
    with failing_write("_draft"):
        token_files.write_token_files(documents_df, str(tmp_path))
    first_manifest, second_manifest = (
        collect_records(
            token_files.write_token_files(documents_df.repartition(n), str(tmp_path))
        )
        for n in (1, 3)
    )
    assert first_manifest == second_manifest
    for overrides in ({"end_id": 1}, {"order": ["rank"]}, {"special_as_text": True}):
        with pytest.raises(FileExistsError):
            token_files.write_token_files(documents_df, str(tmp_path), **overrides)


def test_uri_schemes_are_normalized_or_rejected_before_writing(spark, monkeypatch):
    monkeypatch.setattr(token_files, "full_uri", lambda spark, folder: folder)
    assert (
        token_files.resolve_shard_uri(spark, "s3a://made-up/ids") == "s3://made-up/ids"
    )
    with pytest.raises(ValueError, match="ftp://made-up"):
        token_files.write_token_files(spark.range(1), "ftp://made-up/ids")
