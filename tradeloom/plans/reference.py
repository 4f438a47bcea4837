"""Plans that build, update, validate and preview the reference tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tradeloom.operators.deliveries import (
    compare_banks,
    corrupt_lines,
    dataset_fields,
    select_valid_rows,
    merge_symbols,
    parse_delivery,
    invalid_symbol_lines,
)
from tradeloom.operators.reference import (
    validate_banks,
    validate_symbols,
    tradable_symbols,
    usable_banks,
    usable_symbols,
    valid_banks,
)
from tradeloom.operators.sampling import sample_rows
from tradeloom.plans.common import PREVIEW_ROWS, read_banks_and_symbols, save
from tradeloom.schemas import BANK_FIELDS, CSV_HEADERS
from tradeloom.sources.files import export_banks_json, infer_json_table
from tradeloom.sources.releases import Release
from tradeloom.sources.tables import read_table
from tradeloom.sources.versions import VersionedTable
from tradeloom.workspace import cached, new_scratch_path

PREVIEW_SIZES = {"banks": 30, "symbols": 10, "ccps": 10, "exchanges": 10}


def convert_delivery(lines: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write and return one Parquet table per dataset, plus a ``quarantine`` of corrupt lines.

    Each dataset table has its header columns followed by ``line_id``, the tiebreaker for duplicate
    keys. The ``out`` directory must be new; all five tables are published atomically.
    """
    release = Release(lines.sparkSession, out)
    with release.draft() as draft, cached(parse_delivery(lines)) as parsed:
        outputs = {
            dataset: select_valid_rows(parsed, dataset, header).select(
                *header, "line_id"
            )
            for dataset, header in CSV_HEADERS.items()
        }
        draft.write(outputs | {"quarantine": corrupt_lines(parsed)})
    return release.read()


def build_reference_tables(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Convert delivered CSV files to four tables and return each line's fields or corrupt text."""
    lines = read_table(spark, tables, "reference_lines", spread=True)
    outputs = convert_delivery(lines, out or new_scratch_path(spark, "reference"))
    corrupt = outputs["quarantine"].select("dataset", col("line").alias("corrupt_line"))
    return dataset_fields(outputs).unionByName(corrupt, allowMissingColumns=True)


def upsert_symbols(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Upsert the delivered symbols into a new table revision; earlier revisions stay readable.

    The first delivery into ``out`` is merged with the stored symbols; later deliveries are merged
    with the latest revision.
    """
    out = out or new_scratch_path(spark, "symbols")
    table = VersionedTable(spark, f"{out}/symbols")
    if table.revisions():
        symbols = table.read_latest().withColumn("symbol_id", lit(0))
    else:
        symbols = read_table(spark, tables, "symbols")
    lines = read_table(spark, tables, "reference_lines", spread=True)
    with cached(parse_delivery(lines, ["symbols"])) as parsed:
        save(invalid_symbol_lines(parsed), out, "quarantine")
        return table.write(merge_symbols(symbols, parsed))


def sync_bank_directory(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write the delivered bank directory and return the added, changed and removed banks."""
    out = out or new_scratch_path(spark, "banks")
    change = col("change")
    lines = read_table(spark, tables, "reference_lines", spread=True)
    with (
        cached(parse_delivery(lines, ["banks"])) as parsed,
        cached(compare_banks(read_table(spark, tables, "banks"), parsed)) as banks,
    ):
        save(corrupt_lines(parsed), out, "quarantine")
        save(banks.filter(change != "removed").drop("change"), out, "banks")
        changes = save(banks.filter(change != "unchanged"), out, "changes")
    return changes.select("swift", "change", "name", "country", "city", "branch")


def screen_reference_rows(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write the tradable banks and symbols, and return the validation status of every row."""
    out = out or new_scratch_path(spark, "usable")
    banks, symbols = read_banks_and_symbols(spark, tables)
    banks = validate_banks(banks, save(usable_banks(banks), out, "banks"))
    symbols = validate_symbols(symbols, save(usable_symbols(symbols), out, "symbols"))
    bank_statuses = banks.select(
        lit("banks").alias("source"), col("bank_id").alias("id"), "status"
    )
    return bank_statuses.union(symbols.select(lit("symbols"), "symbol_id", "status"))


def sample_reference_rows(
    spark: SparkSession,
    tables: str,
    sizes: Mapping[str, int] = PREVIEW_SIZES,
    seed: int = 1,
) -> DataFrame:
    """Return a small, ordered random sample of each reference table's keys for manual review."""
    filters = {"banks": valid_banks, "symbols": tradable_symbols}

    def sample_table(name: str) -> DataFrame:
        table = read_table(spark, tables, name)
        key_column = table.columns[0]
        keys = (filters[name](table) if name in filters else table).select(key_column)
        return sample_rows(keys, sizes[name], key_column, seed).select(
            lit(name).alias("source"),
            "position",
            col(key_column).cast("string").alias("row_key"),
            keys.agg(count("*")).scalar().alias("population"),
        )

    return reduce(DataFrame.union, map(sample_table, sizes))


def query_banks_json(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    sql: str = "SELECT * FROM banks",
) -> DataFrame:
    """Export the bank directory as JSON, then query the export through a view named ``banks``."""
    path = export_banks_json(
        read_table(spark, tables, "banks"), out or new_scratch_path(spark, "banks")
    )
    exported = infer_json_table(spark, path, expected=BANK_FIELDS)
    exported.select(*BANK_FIELDS).createOrReplaceTempView("banks")
    result = spark.sql(sql)
    result.show(PREVIEW_ROWS)
    return result
