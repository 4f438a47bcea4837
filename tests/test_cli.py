"""End-to-end CLI tests using files on disk."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.brute_force import message_batches
from tests.support import assert_same_rows, connect_duckdb, stored
from tradeloom.cli import main
from tradeloom.plans.catalog import PLANS
from tradeloom.plans.reference import build_reference_tables
from tradeloom.plans.streams_sql import ARCHIVE_EVOLVING_FIELDS, SLIDING_TOKEN_COUNTS
from tradeloom.schemas import CSV_HEADERS
from tradeloom.sources.topics import FolderSink
from tradeloom.streaming.archiving import TradeArchive
from tradeloom.streaming.intake import VectorIngestionJob
from tradeloom.streaming.totals import TopicCounts


def run(command: str) -> None:
    main(command.split())


def test_list_prints_one_line_per_plan(capsys):
    run("list")
    assert len(capsys.readouterr().out.splitlines()) == len(PLANS)


def test_readme_lists_every_plan():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in PLANS if f"| `{name}` |" not in readme] == []


def test_exits_when_path_arguments_are_missing():
    with pytest.raises(SystemExit):
        run("report --source log --topics trades")


def test_run_accepts_plan_arguments_and_saves_result(spark, tables, tmp_path):
    run(
        f'run currency_bucket_shares --tables {tables} --set keep=["USD"] --save {tmp_path}/shares'
    )
    assert set(pq.read_table(f"{tmp_path}/shares")["bucket"].to_pylist()) == {
        "USD",
        "OTHER",
    }


def test_report_publishes_stats_and_archives_trades(spark, tables, tmp_path):
    run(
        f"report --source {tables}/messages.parquet --topics trades --tables {tables} "
        f"--sink {tmp_path}/topics --folder {tmp_path}/job --archive {tmp_path}/archive --final"
    )
    batches = message_batches(tables).values()
    assert FolderSink(spark, f"{tmp_path}/topics").read("kmstats").count() == len(
        batches
    )
    assert TradeArchive(spark, f"{tmp_path}/archive").trades().count() == sum(
        map(len, batches)
    )
    run(
        f"run assign_clusters --tables {tables} --table trade_legs={tmp_path}/archive/archive "
        f"--save {tmp_path}/scored"
    )
    assert pq.read_table(f"{tmp_path}/scored").num_rows == sum(map(len, batches))


def test_publish_is_idempotent(spark, tables, tmp_path):
    counts = set()
    for _ in range(2):
        run(
            f"publish --executions {tables}/executions.parquet --tables {tables} "
            f"--sink {tmp_path}/topics --folder {tmp_path}/job"
        )
        counts.add(FolderSink(spark, f"{tmp_path}/topics").read("trades").count())
    assert len(counts) == 1 and counts.pop() > 500


def test_score_uses_trained_model(spark, tables, tmp_path):
    source_args = f"--source {tables}/messages.parquet --final"
    run(f"train {source_args} --folder {tmp_path}")
    run(
        f"score {source_args} --topics ttrades --model {tmp_path}/model --folder {tmp_path}/job --lag 1"
    )
    n_vectors = sum(map(len, message_batches(tables, "ttrades").values()))
    assert spark.read.parquet(f"{tmp_path}/job/scores").count() == n_vectors


@pytest.mark.parametrize(
    ("job", "options", "sql"),
    [
        ("archive", "--topics trades --all-fields", ARCHIVE_EVOLVING_FIELDS),
        ("windows", "--by-arrival --max-bytes 1000", SLIDING_TOKEN_COUNTS),
    ],
    ids=["archive", "windows"],
)
def test_job_processes_entire_log(spark, tables, tmp_path, job, options, sql):
    run(
        f"{job} --source {tables}/messages.parquet --folder {tmp_path} --final {options}"
    )
    output_df = spark.read.schema("token string").parquet(f"{tmp_path}/{job}")
    assert output_df.count() == len(connect_duckdb(tables).execute(sql).fetchall())


def test_release_rejects_incomplete_delivery(spark, tables, tmp_path):
    (tmp_path / "ccps.csv").write_text(",".join(CSV_HEADERS["ccps"]))
    with pytest.raises(SystemExit, match="banks, ccps, exchanges, symbols"):
        run(
            f"release --delivery {tmp_path} --tables {tables} --releases {tmp_path}/releases"
        )
    assert not list(tmp_path.glob("releases/release-*"))


def test_routed_topics_are_counted(spark, tables, tmp_path):
    run(
        f"route --source {tables}/messages.parquet --folder {tmp_path} --topics kmstats,007"
    )
    totals = TopicCounts(spark, str(tmp_path)).totals().collect()
    assert_same_rows(totals, [("kmstats", 1, 2), ("007", 1, 2)])


def test_files_in_watched_directory_are_ingested_once(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name in ("a", "b"):
        (tmp_path / "in" / name).write_text("[1,2,3,4]\n[1,2]\n[5,6,7,8]\n")
        run(
            f"train --vectors {tmp_path}/in --folder {tmp_path}/job --k 2 --half-life 3"
        )
    ingestion_job = VectorIngestionJob(spark, f"{tmp_path}/job")
    assert (ingestion_job.vectors().count(), ingestion_job.bad_lines().count()) == (
        4,
        2,
    )


def test_converted_csv_files_match_tables_built_from_stored_lines(
    spark, larger_tables, tmp_path
):
    for row in sorted(
        stored(larger_tables, "reference_lines"), key=lambda row: row["line_no"]
    ):
        path = tmp_path / "delivery" / row["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a") as file:
            print(row["line"], file=file)
    run(f"convert --delivery {tmp_path}/delivery --out {tmp_path}/files")
    build_reference_tables(spark, larger_tables, f"{tmp_path}/lines")
    for name, header in CSV_HEADERS.items():
        paths = (tmp_path / source / f"{name}.parquet" for source in ("files", "lines"))
        assert_same_rows(
            *(pq.read_table(path, columns=header).to_pylist() for path in paths)
        )
