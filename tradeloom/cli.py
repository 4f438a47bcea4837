"""The command line: run a plan over stored tables, or a job over a live source."""

import argparse
import inspect
import json
import logging
import time
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators.deliveries import DeliveryLimits
from tradeloom.operators.dictionary import category_weights
from tradeloom.operators.features import with_line_features
from tradeloom.operators.kmeans import CLUSTERS
from tradeloom.operators.messages import with_features
from tradeloom.operators.online_kmeans import Forgetting, OnlineKMeans
from tradeloom.operators.windows import Windows
from tradeloom.plans.catalog import PLANS
from tradeloom.plans.common import PREVIEW_ROWS, read_banks_and_symbols, lookup_tables
from tradeloom.plans.reference import convert_delivery
from tradeloom.plans.releases import release_delivery
from tradeloom.schemas import DELIMITED_TOPIC, FEATURES, TABLE_SCHEMAS, TRADES_TOPIC
from tradeloom.session import build_session
from tradeloom.sources.files import read_reference_csv, read_vector_stream
from tradeloom.sources.releases import ReleaseSeries
from tradeloom.sources.tables import Tables, stream_parquet
from tradeloom.sources.topics import open_sink, read_topic_stream
from tradeloom.streaming.archiving import TradeArchive, WholeMessageArchive
from tradeloom.streaming.following import score_stream
from tradeloom.streaming.holding import HoldingPublisher
from tradeloom.streaming.intake import TopicRouter, VectorIngestionJob
from tradeloom.streaming.job import Schedule, run_concurrently
from tradeloom.streaming.models import ModelTraining
from tradeloom.streaming.publishing import run_trade_stream
from tradeloom.streaming.totals import TopicCounts
from tradeloom.streaming.windowing import TokenWindows

OPTION_HELP = {
    "tables": "folder of the input tables, each named <table>.parquet",
    "source": "kafka://host:port, or a Parquet message log",
    "sink": "kafka://host:port, or a folder",
    "topics": "comma-separated topic names",
    "folder": "where the job keeps its outputs and progress",
    "executions": "Parquet file or folder of executions",
    "vectors": "folder in which vector text files appear",
    "delivery": "folder of the banks, ccps, exchanges and symbols CSV files",
    "model": "the folder model within a training job's folder",
    "releases": "folder of the numbered releases that succeed the tables",
    "out": "new folder to write to",
}


def _read_messages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_topic_stream(spark, args.source, args.topics, max_bytes=args.max_bytes)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one plan over stored tables and show its first rows."""
    result = PLANS[args.plan](spark, args.tables, **dict(args.set))
    if args.save:
        result.write.parquet(args.save, "errorifexists")
        result = spark.read.parquet(args.save)
    result.show(args.rows)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a cluster report for every five seconds of trades."""
    run_trade_stream(
        spark,
        source=args.source,
        topics=args.topics,
        reports=args.sink,
        folder=args.folder,
        dictionary=category_weights(
            *read_banks_and_symbols(spark, args.tables), FEATURES
        ),
        archive=args.archive,
        all_fields=args.all_fields,
        schedule=Schedule(args.every, args.final),
        per_trigger=args.per_trigger,
        max_bytes=args.max_bytes,
        grace_batches=args.grace,
    )


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive trade messages, as typed wire fields or with every field sent."""
    job = (WholeMessageArchive if args.all_fields else TradeArchive)(spark, args.folder)
    job.run(_read_messages(spark, args), Schedule(args.every, args.final))


def _create_publisher(
    spark: SparkSession, args: argparse.Namespace, **options: Any
) -> HoldingPublisher:
    lookups = lookup_tables(spark, args.tables)
    sink = open_sink(spark, args.sink)
    return HoldingPublisher(spark, args.folder, *lookups, sink, args.topic, **options)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the legs of the executions that have not been published yet."""
    schema = TABLE_SCHEMAS["executions"]
    executions = stream_parquet(
        spark, args.executions, schema, max_bytes=args.max_bytes
    )
    series = ReleaseSeries(spark, args.releases, args.tables) if args.releases else None
    following = {"releases": series, "load": partial(lookup_tables, spark)}
    job = _create_publisher(spark, args, horizon_seconds=args.horizon, **following)
    job.publish(executions, Schedule(args.every, args.final))


def _retry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish what a stopped publisher held back, as far as newer tables make it tradable."""
    _create_publisher(spark, args).retry()


def _route(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deliver messages to one folder per topic, and keep count of them."""
    jobs = [TopicRouter(spark, args.folder), TopicCounts(spark, args.folder)]
    run_concurrently(
        jobs, _read_messages(spark, args), Schedule(args.every, args.final)
    )


def _windows(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the comma-separated feed's token counts as each sliding window closes."""
    windows = Windows(args.length, args.slide, args.lateness, args.by_arrival)
    job = TokenWindows(spark, args.folder, windows=windows, grace_seconds=args.grace)
    job.run(
        _read_messages(spark, args), Schedule(args.every, args.final, args.by_clock)
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a model trained on trade messages, or on a watched folder whose vectors it stores."""
    forgetting = (
        Forgetting.half_life(args.half_life) if args.half_life else Forgetting()
    )
    trainer = OnlineKMeans(len(FEATURES), args.k, forgetting=forgetting)
    jobs = [ModelTraining(spark, args.folder, trainer=trainer)]
    if args.vectors:
        jobs.append(VectorIngestionJob(spark, args.folder))
        vectors = with_line_features(
            read_vector_stream(spark, args.vectors, args.max_bytes)
        )
    else:
        vectors = with_features(_read_messages(spark, args))
    run_concurrently(jobs, vectors, Schedule(args.every, args.final))


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score trade messages by the model table that a training job keeps current."""
    deadline = time.monotonic() + args.wait
    score_stream(
        spark,
        source=args.source,
        topics=args.topics,
        model=args.model,
        folder=args.folder,
        schedule=Schedule(args.every, args.final),
        lag_batches=args.lag,
        max_bytes=args.max_bytes,
        worth_waiting=lambda: time.monotonic() < deadline,
    )


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a delivery of reference CSV files to Parquet."""
    convert_delivery(read_reference_csv(spark, args.delivery), args.out)


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make a delivery the next release of the reference tables, unless it looks damaged."""
    series = ReleaseSeries(spark, args.releases, args.tables)
    limits = DeliveryLimits(args.removed_percent, args.corrupt_percent)
    audit = release_delivery(read_reference_csv(spark, args.delivery), series, limits)
    audit.show()
    if refused := sorted(
        row.dataset for row in audit.collect() if not row.within_limits
    ):
        raise SystemExit(f"not released; beyond the limits: {', '.join(refused)}")


def _plan_argument(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tradeloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the plans.")

    def command(
        action: Callable, *required: str, streams: bool = True
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        sub.set_defaults(action=action)
        for name in required:
            sub.add_argument(f"--{name}", required=True, help=OPTION_HELP[name])
        if "tables" in required:
            elsewhere = "read one table from another path, such as a job's output"
            sub.add_argument(
                "--table", action="append", default=[], help=f"NAME=PATH: {elsewhere}"
            )
        if streams:
            timing = sub.add_mutually_exclusive_group()
            timing.add_argument(
                "--every", type=int, help="keep running, every so many seconds"
            )
            timing.add_argument(
                "--final", action="store_true", help="no more input will come"
            )
            sub.add_argument("--max-bytes", type=int, help="most input per micro-batch")
        return sub

    run = command(_run, "tables", streams=False)
    run.add_argument("plan", choices=PLANS, metavar="plan")
    run.add_argument(
        "--set", type=_plan_argument, nargs="*", default=[], metavar="NAME=VALUE"
    )
    run.add_argument("--save", help="also write the result to this new Parquet folder")
    run.add_argument(
        "--rows", type=int, default=PREVIEW_ROWS, help="how many rows to show"
    )
    report = command(_report, "source", "topics", "sink", "folder", "tables")
    report.add_argument("--archive", help="also archive the trades in this folder")
    report.add_argument(
        "--per-trigger", type=int, help="most messages or files per micro-batch"
    )
    report.add_argument(
        "--grace", type=int, default=0, help="batches to wait for stragglers"
    )
    publish = command(_publish, "executions", "tables", "sink", "folder")
    publish.add_argument("--topic", default=TRADES_TOPIC)
    publish.add_argument(
        "--horizon", type=int, help="forget an id after this many seconds"
    )
    publish.add_argument("--releases", help=f"follow this {OPTION_HELP['releases']}")
    retry = command(_retry, "tables", "sink", "folder", streams=False)
    retry.add_argument("--topic", default=TRADES_TOPIC)
    for archiving in (report, command(_archive, "source", "topics", "folder")):
        archiving.add_argument(
            "--all-fields", action="store_true", help="keep whole JSON objects"
        )
    command(_route, "source", "folder").add_argument(
        "--topics", help=OPTION_HELP["topics"]
    )
    windows = command(_windows, "source", "folder")
    windows.add_argument(
        "--topics", default=DELIMITED_TOPIC, help=OPTION_HELP["topics"]
    )
    windows.add_argument(
        "--grace", type=int, default=0, help="seconds to wait for stragglers"
    )
    for name in ("length", "slide", "lateness"):
        windows.add_argument(
            f"--{name}", type=int, default=getattr(Windows, name), help="seconds"
        )
    windows.add_argument(
        "--by-arrival", action="store_true", help="instead of by trade time"
    )
    windows.add_argument(
        "--by-clock", action="store_true", help="close windows in a silence too"
    )
    score = command(_score, "source", "topics", "model", "folder")
    score.add_argument(
        "--wait", type=int, default=0, help="seconds to give the trainer"
    )
    score.add_argument(
        "--lag", type=int, default=0, help="use the model of so many batches ago"
    )
    train = command(_train, "folder")
    inputs = train.add_mutually_exclusive_group(required=True)
    for name in ("vectors", "source"):
        inputs.add_argument(f"--{name}", help=OPTION_HELP[name])
    train.add_argument("--topics", default=TRADES_TOPIC, help=OPTION_HELP["topics"])
    train.add_argument("--k", type=int, default=CLUSTERS, help="number of clusters")
    train.add_argument(
        "--half-life", type=float, help="forget half in this many batches"
    )
    command(_convert, "delivery", "out", streams=False)
    release = command(_release, "delivery", "tables", "releases", streams=False)
    for name, percent in vars(DeliveryLimits()).items():
        release.add_argument(f"--{name.replace('_', '-')}", type=float, default=percent)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    args = _build_parser().parse_args(arguments)
    if args.command == "list":
        for name, plan in PLANS.items():
            print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tradeloom").setLevel(logging.INFO)
    if "tables" in args:
        args.tables = Tables(
            args.tables, **dict(table.split("=", 1) for table in args.table)
        )
    settings = dict(setting.split("=", 1) for setting in args.conf)
    args.action(
        SparkSession.getActiveSession() or build_session(args.master, settings), args
    )
