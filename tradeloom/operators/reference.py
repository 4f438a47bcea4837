"""Validation, deduplication and maximum ids for bank and symbol reference data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tradeloom.functions.encoding import institution, numeric_id
from tradeloom.functions.text import has_text
from tradeloom.operators.relational import first_per_key

INSTRUMENT = ["exchange", "symbol"]


def valid_banks(banks: DataFrame) -> DataFrame:
    """Return banks whose SWIFT code is non-empty and contains no double quote."""
    return banks.filter(has_text(col("swift")) & ~col("swift").contains('"'))


def tradable_symbols(symbols: DataFrame) -> DataFrame:
    """Return symbols that have a currency."""
    return symbols.filter(has_text(col("currency")))


def usable_banks(banks: DataFrame) -> DataFrame:
    """Keep the first valid bank per SWIFT code, so lookup joins cannot fan out."""
    return first_per_key(valid_banks(banks), ["swift"], "bank_id")


def usable_symbols(symbols: DataFrame) -> DataFrame:
    """Keep the first tradable row per non-null (exchange, symbol) key."""
    valid_symbols = tradable_symbols(symbols).dropna(subset=INSTRUMENT)
    return first_per_key(valid_symbols, INSTRUMENT, "symbol_id")


def _attach_validation_status(
    df: DataFrame, usable_df: DataFrame, id_col: str, error: Column
) -> DataFrame:
    # Join on the unique id so that a heavily duplicated business key cannot cause skew.
    joined = df.join(
        usable_df.select(id_col, lit("usable").alias("status")), id_col, "left"
    )
    return joined.withColumn("status", coalesce(error, "status", lit("shadowed")))


def validate_banks(banks: DataFrame, usable_df: DataFrame) -> DataFrame:
    """Add a ``status`` column: ``usable``, ``no_swift``, ``quote_in_swift`` or ``shadowed``."""
    swift = col("swift")
    error = when(~has_text(swift), "no_swift").when(
        swift.contains('"'), "quote_in_swift"
    )
    return _attach_validation_status(banks, usable_df, "bank_id", error)


def validate_symbols(symbols: DataFrame, usable_df: DataFrame) -> DataFrame:
    """Add a ``status`` column: ``usable``, ``no_currency``, ``no_key`` or ``shadowed``."""
    has_null_key = col("exchange").isNull() | col("symbol").isNull()
    error = when(~has_text(col("currency")), "no_currency").when(has_null_key, "no_key")
    return _attach_validation_status(symbols, usable_df, "symbol_id", error)


def max_ids(banks: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return one row with the maximum numeric id of each attribute, defaulting to 0."""
    bank_ids = valid_banks(banks).select(
        numeric_id(col("country")).alias("max_country"),
        numeric_id(col("swift")).alias("max_branch"),
        numeric_id(institution(col("swift"))).alias("max_bank"),
    )
    symbol_ids = tradable_symbols(symbols).select(
        numeric_id(col("symbol")).alias("max_symbol"),
        numeric_id(col("currency")).alias("max_currency"),
        numeric_id(col("exchange")).alias("max_exchange"),
    )
    ids = bank_ids.unionByName(symbol_ids, allowMissingColumns=True)
    return ids.agg(
        *(coalesce(F.max(name), lit(0.0)).alias(name) for name in ids.columns)
    )
