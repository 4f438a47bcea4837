"""Plans that clean symbol lists and enrich symbols with market data.

In ``symbol_lines``, the ``raw`` list is tab-separated and the ``candidates`` list comma-separated.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from tradeloom.operators.reference import INSTRUMENT, tradable_symbols
from tradeloom.operators.relational import count_where, first_per_key
from tradeloom.operators.symbols import (
    REQUEST_LIMITS,
    WORK_LIST_TYPES,
    attach_quotes,
    clean_symbol_lines,
    flag_latest_quotes,
    is_clean,
    audit_loads,
    mark_present,
    latest_quotes,
    quote_candidates,
    quote_history,
    refresh_quotes,
    work_lists,
)
from tradeloom.plans.common import report_load_counts, save
from tradeloom.schemas import SYMBOL_FIELDS, SYMBOL_SCHEMA
from tradeloom.sources.files import append_symbols, read_symbols, write_symbols
from tradeloom.sources.tables import read_table
from tradeloom.sources.versions import VersionedTable
from tradeloom.workspace import cached, materialize, new_scratch_path


def _read_symbol_list(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, "symbol_lines").filter(col("list_name") == name)


def _read_quote_responses(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "quote_responses", spread=True)


def clean_symbol_list(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Append the raw list's clean lines to a CSV, dropping lines that would corrupt it."""
    out = out or new_scratch_path(spark, "symbols")
    raw_lines = _read_symbol_list(spark, tables, "raw")
    clean_lines = clean_symbol_lines(raw_lines).select(
        "line_id", col("line").alias("csv_line")
    )
    clean_lines.select("csv_line").write.mode("append").text(f"{out}/clean_symbols.csv")
    counts = count_where(
        raw_lines, lines_read=lit(True), lines_passed=is_clean(col("line"))
    )
    report_load_counts(spark, out, "clean_symbol_list", **counts.first().asDict())
    return clean_lines


def parse_quotes(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Parse stored quote service responses into a history, flagging each symbol's latest quote."""
    history = quote_history(_read_quote_responses(spark, tables))
    quotes = flag_latest_quotes(
        save(history, out or new_scratch_path(spark, "quotes"), "history")
    )
    return quotes.withColumnRenamed("last_price", "price")


def quote_work_list(
    spark: SparkSession, tables: str, limits: Mapping[str, int] = REQUEST_LIMITS
) -> DataFrame:
    """Return the symbols to request in the next quote runs, up to each run's request limit."""
    lines = _read_symbol_list(spark, tables, "candidates")
    stored_symbols = read_table(spark, tables, "symbols")
    return work_lists(lines, stored_symbols, limits).select(
        "work_list", "position", "line_id", "symbol"
    )


def symbol_load_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report each symbol load's progress: lines read, accepted, already present and pending."""
    raw_lines = _read_symbol_list(spark, tables, "raw")
    candidates = _read_symbol_list(spark, tables, "candidates")
    clean_symbols = clean_symbol_lines(raw_lines).select(
        substring_index("line", ",", 1).alias("symbol")
    )
    loads = {"clean": (raw_lines, clean_symbols)} | {
        name: (candidates, quote_candidates(candidates, types))
        for name, types in WORK_LIST_TYPES.items()
    }
    return audit_loads(loads, read_table(spark, tables, "symbols"))


def load_first_quotes(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Enrich new currency symbols with their initial market data and append them to a CSV.

    Symbols already in that CSV are skipped, so an interrupted load is safe to rerun.
    """
    out = out or new_scratch_path(spark, "symbols")
    path = f"{out}/quoted_symbols.csv"
    lines = _read_symbol_list(spark, tables, "candidates")
    quotes = latest_quotes(_read_quote_responses(spark, tables))
    loaded_symbols = read_symbols(spark, path).select("symbol").fillna("")
    existing_symbols = (
        read_table(spark, tables, "symbols").select("symbol").union(loaded_symbols)
    )
    with cached(
        mark_present(quote_candidates(lines, ["currency"]), existing_symbols)
    ) as eligible:
        pending_symbols = eligible.filter(~col("present")).select(
            "line_id", *SYMBOL_FIELDS
        )
        added = materialize(attach_quotes(pending_symbols, quotes), "added")
        present_count = eligible.filter("present").count()
    append_symbols(added, path)
    counts = {
        "lines_read": lines.count(),
        "already_present": present_count,
        "added": added.count(),
    }
    report_load_counts(spark, out, "load_first_quotes", **counts)
    return added


def refresh_symbol_quotes(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write a new symbol CSV with every stored symbol's latest currency and market data."""
    symbols = read_table(spark, tables, "symbols")
    quotes = latest_quotes(_read_quote_responses(spark, tables))
    refreshed = materialize(refresh_quotes(symbols, quotes), "refreshed")
    write_symbols(
        refreshed, f"{out or new_scratch_path(spark, 'symbols')}/refreshed_symbols.csv"
    )
    return refreshed


def onboard_raw_symbols(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Clean and enrich the raw list, appending new tradable symbols to a copy of the symbol table.

    Returns the symbols added by this run. Reruns with the same ``out`` are idempotent.
    """
    out = out or new_scratch_path(spark, "symbols")
    table = VersionedTable(spark, f"{out}/symbols", SYMBOL_SCHEMA)
    if not table.revisions():
        table.write(read_table(spark, tables, "symbols").select(*SYMBOL_FIELDS))
    raw_lines = _read_symbol_list(spark, tables, "raw")
    quotes = latest_quotes(_read_quote_responses(spark, tables))
    candidates = quote_candidates(clean_symbol_lines(raw_lines), ["currency", "equity"])
    with cached(mark_present(candidates, table.read_all())) as flagged_candidates:
        new_symbols = first_per_key(
            flagged_candidates.filter(~col("present")), INSTRUMENT, "line_id"
        )
        added = table.write(
            tradable_symbols(attach_quotes(new_symbols.select(*SYMBOL_FIELDS), quotes))
        )
        stage_counts = (
            count_where(raw_lines, read=lit(True), clean=is_clean(col("line"))),
            count_where(
                flagged_candidates, selected=lit(True), unknown=~col("present")
            ),
            count_where(added, added=lit(True)),
        )
        counts = {
            name: count
            for df in stage_counts
            for name, count in df.first().asDict().items()
        }
    report_load_counts(spark, out, "onboard_raw_symbols", **counts)
    return added
