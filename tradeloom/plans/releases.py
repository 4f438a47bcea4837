"""Plans that publish reference tables as atomic releases, and plans that consume those releases.

On a rerun with the same ``out``, each plan reuses a completed release or rebuilds an incomplete one.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    count,
    count_if,
    from_json,
    lit,
    shiftleft,
    struct,
    to_json,
    when,
    xxhash64,
)

from tradeloom.operators.crawl import bank_directory, find_malformed_responses
from tradeloom.operators.deliveries import (
    DeliveryLimits,
    compare_banks,
    corrupt_lines,
    dataset_fields,
    select_valid_rows,
    summarize_delivery_changes,
    merge_symbols,
    parse_delivery,
    invalid_symbol_lines,
)
from tradeloom.operators.reference import INSTRUMENT
from tradeloom.operators.symbols import (
    attach_quotes,
    clean_symbol_lines,
    latest_quotes,
    quote_candidates,
    refresh_quotes,
    split_symbol_lines,
    unquoted_symbols,
    unreadable_symbol_lines,
)
from tradeloom.plans.common import lookup_tables, report_load_counts, save
from tradeloom.plans.reference import convert_delivery
from tradeloom.schemas import (
    BANK_FIELDS,
    BUY,
    CSV_HEADERS,
    SELL,
    SYMBOL_FIELDS,
    TRADES_TOPIC,
)
from tradeloom.sources.files import round_trip_csv
from tradeloom.sources.releases import DraftRelease, Release, ReleaseSeries
from tradeloom.sources.tables import read_table, stream_table
from tradeloom.sources.topics import FolderSink
from tradeloom.streaming.holding import HoldingPublisher
from tradeloom.workspace import cached, new_scratch_path

# Datasets sourced only from delivered files.
DELIVERED = ("ccps", "exchanges")

Stages = Mapping[str, tuple[DataFrame, DataFrame]]


def _run_symbol_stages(
    symbol_lines: DataFrame, stored_symbols: DataFrame, quotes: DataFrame, folder: str
) -> Stages:
    """Run the clean, quote and refresh stages and return each stage's input and CSV output."""
    raw_lines, candidates = (
        symbol_lines.filter(col("list_name") == name) for name in ("raw", "candidates")
    )
    clean_symbols = round_trip_csv(
        split_symbol_lines(clean_symbol_lines(raw_lines)), f"{folder}/clean_symbols.csv"
    )
    clean_lines = clean_symbols.select("line_id", concat_ws(",", *SYMBOL_FIELDS))
    all_candidates = candidates.select("line_id", "line").union(clean_lines)

    eligible = unquoted_symbols(
        quote_candidates(all_candidates, ["currency"]), stored_symbols
    )
    with_initial_quotes = attach_quotes(
        eligible.select("line_id", *SYMBOL_FIELDS), quotes
    )
    quoted = round_trip_csv(with_initial_quotes, f"{folder}/quoted_symbols.csv")

    # Stored and new symbols never share a key, so their IDs only need to be distinct.
    existing_symbols = stored_symbols.select(
        shiftleft("symbol_id", 1).alias("line_id"), *SYMBOL_FIELDS
    )
    all_symbols = existing_symbols.union(
        quoted.withColumn("line_id", shiftleft("line_id", 1) + 1)
    )
    refreshed = round_trip_csv(
        refresh_quotes(all_symbols, quotes), f"{folder}/refreshed_symbols.csv"
    )
    return {
        "clean": (raw_lines, clean_symbols),
        "quote": (all_candidates, quoted),
        "refresh": (all_symbols, refreshed),
    }


def _count_stage_rows(spark: SparkSession, stages: Stages) -> DataFrame:
    tagged_dfs = (
        df.select(lit(stage).alias("stage"), lit(is_output).alias("is_output"))
        for stage, dfs in stages.items()
        for df, is_output in zip(dfs, (False, True), strict=True)
    )
    stage_placeholders = spark.tvf.explode(lit(list(stages))).select(
        "*", lit(None).cast("boolean")
    )
    return (
        reduce(DataFrame.union, [*tagged_dfs, stage_placeholders])
        .groupBy("stage")
        .agg(
            count_if(~col("is_output")).alias("read"),
            count_if("is_output").alias("kept"),
        )
    )


def _build_from_sources(spark: SparkSession, tables: str, draft: DraftRelease) -> None:
    response_tables = ("crawl_responses", "quote_responses")
    responses = {
        name: read_table(spark, tables, name, spread=True) for name in response_tables
    }
    symbol_lines, stored_symbols = (
        read_table(spark, tables, name) for name in ("symbol_lines", "symbols")
    )
    parsed = parse_delivery(read_table(spark, tables, "reference_lines"), DELIVERED)

    pages = responses["crawl_responses"]
    csv_folder = f"{draft.folder}/csv"
    stages = {
        "crawl": (
            pages,
            round_trip_csv(bank_directory(pages), f"{csv_folder}/banks.csv"),
        )
    }
    with cached(latest_quotes(responses["quote_responses"])) as quotes:
        stages |= _run_symbol_stages(symbol_lines, stored_symbols, quotes, csv_folder)
    for name in DELIVERED:
        lines = parsed.filter(col("dataset") == name)
        stages[name] = lines, select_valid_rows(parsed, name, CSV_HEADERS[name])

    stage_outputs = {stage: output for stage, (_, output) in stages.items()}
    # Crawled banks are unordered, so use a row hash as the tiebreaker for duplicate SWIFT codes.
    stage_outputs["banks"] = stage_outputs["crawl"].withColumn(
        "line_id", xxhash64(to_json(struct("*")))
    )
    stage_outputs["symbols"] = stage_outputs["refresh"].toDF(
        "line_id", *CSV_HEADERS["symbols"]
    )
    outputs = {
        name: stage_outputs[name].select(*header, "line_id")
        for name, header in CSV_HEADERS.items()
    }

    malformed_lines = unreadable_symbol_lines(symbol_lines).withColumnRenamed(
        "list_name", "dataset"
    )
    outputs["quarantine"] = corrupt_lines(parsed).unionByName(
        malformed_lines, allowMissingColumns=True
    )
    malformed_responses = (
        find_malformed_responses(
            df.select(lit(name).alias("source"), "seq", "request_key", "body")
        )
        for name, df in responses.items()
    )
    outputs["unparsed"] = reduce(DataFrame.union, malformed_responses)
    draft.write(outputs | {"stage_counts": _count_stage_rows(spark, stages)})


def sources_to_reference_tables(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Build and release four reference tables from stored pages, symbol lists and quotes via CSV.

    The ``reference`` folder in ``out`` is published atomically. Along with the tables, it contains
    each stage's CSV, the ``quarantine``, the ``unparsed`` responses and the ``stage_counts``.
    """
    out = out or new_scratch_path(spark, "sources")
    release = Release(spark, f"{out}/reference")
    if not release.exists():
        with release.draft() as draft:
            _build_from_sources(spark, tables, draft)
    released_tables = release.read()
    stage_counts = sorted(released_tables["stage_counts"].collect())
    counts = {
        f"{row.stage}_{metric}": row[metric]
        for row in stage_counts
        for metric in ("read", "kept")
    }
    report_load_counts(spark, out, "sources_to_reference_tables", **counts)
    return dataset_fields(released_tables)


def release_delivery(
    lines: DataFrame, series: ReleaseSeries, limits: DeliveryLimits
) -> DataFrame:
    """Publish a delivery as the next release if it has changes and every dataset is within limits.

    Returns the ``summarize_delivery_changes`` result against the latest release, with
    ``within_limits`` and ``released`` flags. The summary is also saved to ``audits``.
    """
    spark = lines.sparkSession
    current_path = series.tables(series.newest())
    current_tables = {
        name: read_table(spark, current_path, name) for name in CSV_HEADERS
    }
    with cached(parse_delivery(lines)) as parsed:
        changes = summarize_delivery_changes(current_tables, parsed).withColumn(
            "within_limits", limits.met()
        )
        audit = save(changes, series.folder, "audits")
        audit_rows = audit.collect()
        has_changes = any(row.added or row.removed or row.changed for row in audit_rows)
        if should_release := has_changes and all(
            row.within_limits for row in audit_rows
        ):
            convert_delivery(lines, series.upcoming().folder)
    return audit.withColumn("released", lit(should_release))


def audit_and_release_delivery(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    removed_percent: float = DeliveryLimits.removed_percent,
    corrupt_percent: float = DeliveryLimits.corrupt_percent,
) -> DataFrame:
    """Audit delivered files against the current tables and release them unless any looks truncated."""
    series = ReleaseSeries(spark, out or new_scratch_path(spark, "releases"), tables)
    lines = read_table(spark, tables, "reference_lines", spread=True)
    return release_delivery(
        lines, series, DeliveryLimits(removed_percent, corrupt_percent)
    )


def _update_reference_tables(
    spark: SparkSession, tables: str, draft: DraftRelease
) -> None:
    lines = read_table(spark, tables, "reference_lines", spread=True)
    with cached(parse_delivery(lines, ["banks", "symbols"])) as parsed:
        bank_changes = compare_banks(read_table(spark, tables, "banks"), parsed)
        banks = bank_changes.filter(col("change") != "removed")
        symbols = merge_symbols(read_table(spark, tables, "symbols"), parsed)
        corrupt_banks = corrupt_lines(parsed).filter(col("dataset") == "banks")
        # Keys are unique at this point, so any distinct ID works as a surrogate key.
        updated_tables = {
            "banks": banks.select(xxhash64("swift").alias("bank_id"), *BANK_FIELDS),
            "symbols": symbols.select(
                xxhash64(*INSTRUMENT).alias("symbol_id"), *SYMBOL_FIELDS
            ),
            "quarantine": corrupt_banks.unionByName(invalid_symbol_lines(parsed)),
        }
        draft.write(updated_tables)


def _summarise_execution_outcomes(
    messages: DataFrame, held_executions: DataFrame
) -> DataFrame:
    parsed_leg = from_json(
        "value", "side string, country string, currency string, category string"
    )
    legs = messages.select(
        col("headers.execution_id").cast("bigint").alias("execution_id"),
        when(col("headers.retry").isNull(), "published")
        .otherwise("released")
        .alias("status"),
        parsed_leg.alias("leg"),
    )
    blocking_reasons = array_remove("reasons", "ccp").alias("reasons")
    held_outcomes = held_executions.select(
        "execution_id", lit("held").alias("status"), blocking_reasons
    )

    def get_country(side: str) -> Column:
        return F.max(when(col("leg.side") == side, col("leg.country")))

    outcomes = legs.unionByName(held_outcomes, allowMissingColumns=True)
    return outcomes.groupBy("execution_id", "status").agg(
        count("leg").alias("legs"),
        get_country(BUY).alias("buyer_country"),
        get_country(SELL).alias("seller_country"),
        F.max("leg.currency").alias("currency"),
        F.max("leg.category").alias("category"),
        F.max("reasons").alias("reasons"),
    )


def release_held_executions(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Hold unmatched executions, then publish those that match the newly delivered reference data.

    Returns each execution's status: ``published`` (first attempt), ``released`` (retry) or ``held``.
    """
    out = out or new_scratch_path(spark, "held")
    sink = FolderSink(spark, f"{out}/topics")
    series = ReleaseSeries(spark, out, tables)
    release_kwargs = {"releases": series, "load": partial(lookup_tables, spark)}
    job = HoldingPublisher(
        spark, f"{out}/sender", *lookup_tables(spark, tables), sink, **release_kwargs
    )
    job.publish(stream_table(spark, tables, "executions"))
    if not series.newest():
        with series.upcoming().draft() as draft:
            _update_reference_tables(spark, tables, draft)
    job.follow_releases()
    return _summarise_execution_outcomes(sink.read(TRADES_TOPIC), job.held())
