"""Transform executions into the buy and sell legs that are published as trade messages.

The bank and symbol tables grow over time, so no join here forces a broadcast. Spark broadcasts a
join side it measures as small, and otherwise splits the skewed partitions of hot banks and symbols.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    struct,
    try_divide,
    upper,
    when,
)

from tradeloom.functions.encoding import (
    currency_bucket,
    institution,
    numeric_id,
    weight_text,
)
from tradeloom.functions.numbers import finite_or_null
from tradeloom.functions.timestamps import iso_millis, utc_date
from tradeloom.operators.messages import parse_json_trades
from tradeloom.operators.reference import INSTRUMENT, usable_banks, usable_symbols
from tradeloom.schemas import BUY, MAX_ID_FIELDS, SELL, WIRE_FIELDS
from tradeloom.workspace import materialize

BANK_ROLES = ("party", "counterparty")

# Broadcasts are re-collected for every micro-batch, so lookup tables above this size are shuffled.
MAX_BROADCAST_BYTES = 4 << 20
_FIELD_BYTES = 8


def _materialize_lookup(
    lookup: DataFrame, name: str, max_broadcast_bytes: int
) -> DataFrame:
    """Materialize a lookup table, adding a shuffle hint if it is too large to broadcast.

    Spark's own estimate uses file size, which can be a small fraction of the uncompressed size.
    """
    stored = materialize(lookup, name)
    values = concat_ws("", *(col(field).cast("string") for field in stored.columns))
    (size,) = stored.agg(
        F.sum(octet_length(values) + _FIELD_BYTES * len(stored.columns))
    ).first()
    return stored.hint("shuffle_hash") if (size or 0) > max_broadcast_bytes else stored


@dataclass(frozen=True)
class ReferenceData:
    """Lookup tables for trade enrichment, each with one row per join key."""

    banks: DataFrame
    symbols: DataFrame
    ccps: DataFrame

    @classmethod
    def of(cls, banks: DataFrame, symbols: DataFrame, ccps: DataFrame) -> Self:
        """Build deduplicated lookup tables from the stored reference tables."""
        deduped = (
            ccps.groupBy("bic_code")
            .agg(F.min(struct("*")).alias("first"))
            .select("first.*")
        )
        return cls(usable_banks(banks), usable_symbols(symbols), deduped)

    def stored(self, max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> Self:
        """Materialize the tables in the shared folder so a long-running stream builds them once."""
        tables = vars(self).items()
        lookups = {
            name: _materialize_lookup(df, name, max_broadcast_bytes)
            for name, df in tables
        }
        return replace(self, **lookups)


def _id_or_zero(text: Column) -> Column:
    return coalesce(numeric_id(text), lit(0.0))


def _bank_attributes(banks: DataFrame, role: str) -> DataFrame:
    institution_code = institution(col("swift"))
    return banks.select(
        col("swift").alias(role),
        col("bank_id").alias(f"{role}_row"),
        col("country").alias(f"{role}_country"),
        weight_text(col("country")).alias(f"{role}_country_weight"),
        weight_text(institution_code).alias(f"{role}_weight"),
        _id_or_zero(institution_code).alias(f"{role}_id"),
    )


def _symbol_attributes(symbols: DataFrame) -> DataFrame:
    return symbols.select(
        *INSTRUMENT,
        col("symbol_id").alias("symbol_row"),
        upper("currency").alias("currency"),
        "type",
        "category",
        "unit",
        weight_text(col("exchange")).alias("exchange_weight"),
        weight_text(col("symbol")).alias("symbol_weight"),
        weight_text(currency_bucket(col("currency"))).alias("currency_weight"),
        _id_or_zero(col("currency")).alias("currency_id"),
    )


def look_up_executions(
    executions: DataFrame, reference: ReferenceData, *, has_copies: bool = True
) -> DataFrame:
    """Deduplicate executions and enrich them with bank, symbol and clearing house attributes.

    Categories are encoded on the reference side, once per bank or symbol instead of once per leg.
    Pass ``has_copies=False`` if the executions are already deduplicated, which saves two sorts.
    """
    enriched = executions.dropDuplicates(["execution_id"]) if has_copies else executions
    for role in BANK_ROLES:
        enriched = enriched.join(_bank_attributes(reference.banks, role), role, "left")
    enriched = enriched.join(_symbol_attributes(reference.symbols), INSTRUMENT, "left")
    known_ccps = reference.ccps.select(col("bic_code").alias("ccp"), "bic_code")
    return enriched.join(known_ccps, "ccp", "left")


def _is_tradable() -> Column:
    tradable = col("side").isNotNull() & col("side").isin(BUY, SELL)
    for key in (*BANK_ROLES, "symbol"):
        tradable &= col(f"{key}_row").isNotNull()
    return tradable


def validate_executions(enriched: DataFrame) -> DataFrame:
    """Return executions that fail validation, with their ``reasons`` and a ``blocked`` flag.

    An unknown clearing house does not block an execution, because that field is optional.
    """
    failures = {key: col(f"{key}_row").isNull() for key in (*BANK_ROLES, "symbol")}
    failures["side"] = col("side").isNull() | ~col("side").isin(BUY, SELL)
    failures["ccp"] = col("ccp").isNotNull() & col("bic_code").isNull()
    reasons = array_compact(
        array(*(when(cond, name) for name, cond in failures.items()))
    )
    invalid = enriched.filter(~_is_tradable() | failures["ccp"])
    return invalid.withColumns({"reasons": reasons, "blocked": ~_is_tradable()})


def blocked_executions(enriched: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given ``columns`` and the ``reasons`` for executions that produce no legs."""
    return validate_executions(enriched).filter("blocked").select(*columns, "reasons")


def tradable_executions(enriched: DataFrame) -> DataFrame:
    """Return the executions that produce legs, with unknown clearing houses set to null."""
    return (
        enriched.filter(_is_tradable())
        .withColumn("ccp", col("bic_code"))
        .drop("bic_code")
    )


def expand_legs(executions: DataFrame) -> DataFrame:
    """Explode each tradable execution into ``leg`` 0 (as executed) and 1 (counterparty's view)."""
    is_original = col("leg") == 0

    def select_by_leg(
        suffix: str, role: str = "party", opposite: str = "counterparty"
    ) -> Column:
        return when(is_original, col(role + suffix)).otherwise(col(opposite + suffix))

    cols = {
        "side": when(is_original == (col("side") == BUY), BUY).otherwise(SELL),
        "country": select_by_leg("_country"),
        "country_weight": select_by_leg("_country_weight"),
    }
    if "trade_date" not in executions.columns:
        cols["trade_date"] = utc_date(col("trade_time"))
    for suffix in ("", "_weight", "_id"):
        cols[f"party{suffix}"] = select_by_leg(suffix)
        cols[f"counterparty{suffix}"] = select_by_leg(suffix, "counterparty", "party")
    to_drop = (
        role + end
        for role in BANK_ROLES
        for end in ("_row", "_country", "_country_weight")
    )
    return (
        executions.withColumn("leg", explode(lit([0, 1])))
        .withColumns(cols)
        .drop(*to_drop)
    )


def attach_id_maxima(legs: DataFrame, maxima: DataFrame) -> DataFrame:
    """Add the columns of the single-row ``maxima`` DataFrame to every leg."""
    with_maxima = legs.withColumn("maxima", maxima.select(struct("*")).scalar())
    return with_maxima.select(*legs.columns, "maxima.*")


def stamp_trade_time(legs: DataFrame) -> DataFrame:
    """Format ``trade_date`` and ``trade_time`` as the UTC strings used in the wire format."""
    trade_time = col("trade_time")
    cols = {
        "trade_date": utc_date(trade_time).cast("string"),
        "trade_time": iso_millis(trade_time),
    }
    return legs.withColumns(cols)


def build_wire_legs(enriched: DataFrame, maxima: DataFrame) -> DataFrame:
    """Return ``execution_id``, ``leg`` and wire fields for both legs of each tradable execution.

    JSON cannot represent NaN or infinity, so non-finite prices are sent as null.
    """
    executions = tradable_executions(enriched).withColumn(
        "price", finite_or_null(col("price"))
    )
    legs = expand_legs(stamp_trade_time(executions))
    with_maxima = attach_id_maxima(legs, maxima.select(*MAX_ID_FIELDS))
    return with_maxima.select("execution_id", "leg", *WIRE_FIELDS)


def scaled_ids(legs: DataFrame, maxima: DataFrame) -> DataFrame:
    """Return each leg's numeric bank and currency ids, plus its party id scaled by ``max_bank``."""
    ids = legs.select(
        "execution_id", "leg", "party_id", "counterparty_id", "currency_id"
    )
    with_maxima = attach_id_maxima(ids, maxima.select("max_bank"))
    return with_maxima.withColumn("party_scaled", try_divide("party_id", "max_bank"))


def enrich_trade_names(messages: DataFrame, reference: ReferenceData) -> DataFrame:
    """Look up the reference names for each JSON trade message; unmatched keys yield null."""
    keys = (*BANK_ROLES, *INSTRUMENT, "ccp")
    trades = parse_json_trades(messages, keys).select(
        "message_id", *(f"trade.{key}" for key in keys)
    )
    for role in BANK_ROLES:
        names = {"swift": role, "name": f"{role}_name", "city": f"{role}_city"}
        trades = trades.join(
            reference.banks.select(*names).withColumnsRenamed(names), role, "left"
        )
    symbol_name = col("name").alias("symbol_name")
    ccp_name = col("full_name").alias("ccp_name")
    symbols = reference.symbols.select(*INSTRUMENT, symbol_name, "last_price")
    ccps = reference.ccps.select(col("bic_code").alias("ccp"), ccp_name)
    enriched = trades.join(symbols, INSTRUMENT, "left").join(ccps, "ccp", "left")
    return enriched.drop(*keys, "counterparty_city")
