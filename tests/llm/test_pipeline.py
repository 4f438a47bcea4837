"""Test the corpus pipeline and each of its stages."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import corpus, generate_text, list_shared_tables
from tests.llm.test_decontamination import reference_leaks
from tests.llm.test_jaccard_join import reference_components
from tests.llm.test_token_files import reference_digest
from tests.support import assert_same_rows, failing_write, collect_records, stored
from tradeloom.workspace import materialize

STAGES = dict(corpus_pipeline.STAGES)


def texts_of(rows) -> dict:
    return {row["doc_id"]: row["text"] for row in rows}


def assert_written_by_epoch(written_rows: list[dict], input_rows: list[tuple]) -> None:
    """Assert that every input row was written and each epoch ends before the next begins."""
    ids = [row["doc_id"] for row in sorted(written_rows, key=lambda row: row["start"])]
    texts = dict(input_rows)
    assert Counter(ids) == Counter(doc_id for doc_id, _ in input_rows)
    assert_same_rows(
        written_rows, reference_digest([(doc_id, texts[doc_id]) for doc_id in ids])
    )
    epochs = [ids[:index].count(doc_id) for index, doc_id in enumerate(ids)]
    assert epochs == sorted(epochs) and epochs[-1] > 0


def test_each_stage_processes_previous_stage_output(spark, corpus_tables):
    documents_df = spark.read.parquet(f"{corpus_tables}/documents.parquet")
    stage_df, results = documents_df, []
    for name, stage in STAGES.items():
        assert stage_df.dtypes == documents_df.dtypes
        stage_df = materialize(stage(spark, stage_df, corpus_tables), name)
        results.append(collect_records(stage_df))
    filtered, deduped, decontaminated, mixed = map(texts_of, results[:4])

    labels = [
        row for row in stored(corpus_tables, "labels") if 0 <= row["doc_id"] < 10**12
    ]
    assert all((row["doc_id"] in filtered) == (row["quality"] == 1) for row in labels)
    assert set(deduped) == set(reference_components(filtered).values()) < set(filtered)
    benchmark = {
        row["item_id"]: row["text"] for row in stored(corpus_tables, "benchmark")
    }
    assert (
        set(decontaminated)
        == set(deduped) - {leak[0] for leak in reference_leaks(deduped, benchmark)}
        < set(deduped)
    )
    assert mixed.items() < decontaminated.items()
    assert max(Counter(row["doc_id"] for row in results[3]).values()) == 2
    assert_written_by_epoch(
        results[4], [(row["doc_id"], row["text"]) for row in results[3]]
    )


def edge_case_rows(stage_name: str, tables_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Return the rows a stage should retain and drop, covering null, shared and duplicate IDs."""
    long_text = generate_text(random.Random(1), 20_000)
    empty_rows = [(-1, None), (-2, ""), (None, None)]
    if stage_name == "quality_classifier":
        texts = texts_of(stored(tables_dir, "documents"))
        rows_by_label = {0: [], 1: []}
        for doc_id, quality, _ in map(dict.values, stored(tables_dir, "labels")[:-3]):
            rows_by_label[quality].append((doc_id, texts[doc_id]))
        (good_id, good_text), (_, bad_text) = rows_by_label[1][0], rows_by_label[0][0]
        retained_rows = [
            *rows_by_label[1],
            (good_id, good_text),
            (None, good_text),
            (-1, good_text),
        ]
        return retained_rows, [*rows_by_label[0], (None, bad_text), *empty_rows]
    if stage_name == "jaccard_join":
        dropped_rows = [
            (1, long_text),
            (2, long_text),
            (3, f"{long_text} more"),
            (4, "a"),
        ]
        return [
            (1, long_text),
            (4, "b"),
            (None, long_text),
            (None, long_text),
            *empty_rows,
        ], dropped_rows
    if stage_name == "decontamination":
        leaked_text = f'{long_text} "{stored(tables_dir, "benchmark")[0]["text"]}"'
        return [(1, long_text), (1, long_text), (None, leaked_text), *empty_rows], [
            (2, leaked_text),
            (2, leaked_text),
            (2, "b"),
        ]
    return [
        (1, long_text),
        (1, long_text),
        (2, long_text),
        *empty_rows,
        *empty_rows,
    ], []


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows(side_by_side, corpus_tables, name):
    def check(spark, name):
        retained_rows, dropped_rows = edge_case_rows(name, corpus_tables)
        input_df = materialize(corpus(spark, retained_rows + dropped_rows), "odd")
        result_df = STAGES[name](spark, input_df, corpus_tables)
        if name == "token_ids":
            assert_written_by_epoch(collect_records(result_df), retained_rows)
        else:
            assert result_df.dtypes == input_df.dtypes
            assert_same_rows(
                collect_records(result_df),
                collect_records(corpus(spark, retained_rows)),
            )

    side_by_side(check)


def test_accepts_empty_corpus_and_cleans_up_intermediate_tables(
    spark, empty_corpus_tables
):
    initial_tables = list_shared_tables(spark)
    assert corpus_pipeline.run(spark, empty_corpus_tables).collect() == []
    new_tables = sorted(
        name.rpartition("-")[0] for name in list_shared_tables(spark) - initial_tables
    )
    assert new_tables == ["token-files", "token_ids"]


def test_resumes_after_failure(spark, corpus_tables, tmp_path, monkeypatch):
    calls = Counter()

    def filter_even_ids(spark, docs, sf_dir):
        calls["even"] += 1
        return docs.filter("doc_id % 2 = 0")

    def filter_low_ids(spark, docs, sf_dir):
        calls["early"] += 1
        if calls["early"] == 1:
            raise ConnectionError("an outage made up for the test")
        return docs.filter("doc_id BETWEEN 1 AND 6")

    stages = [
        ("even", filter_even_ids),
        ("early", filter_low_ids),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    dirs = {"work": f"{tmp_path}/work", "out": f"{tmp_path}/out"}
    with pytest.raises(ConnectionError):
        corpus_pipeline.run(spark, corpus_tables, **dirs)
    with failing_write("token_ids"):
        corpus_pipeline.run(spark, corpus_tables, **dirs)
    shard_files = set(tmp_path.glob("out/shard-*"))
    resumed_rows = collect_records(corpus_pipeline.run(spark, corpus_tables, **dirs))
    assert calls == {"even": 1, "early": 2} and shard_files == set(
        tmp_path.glob("out/shard-*")
    )
    assert sorted(row["doc_id"] for row in resumed_rows) == [2, 4, 6]
    assert_same_rows(
        collect_records(corpus_pipeline.run(spark, corpus_tables)), resumed_rows
    )
