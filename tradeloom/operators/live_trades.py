"""Compute totals, last prices and leg pairs from JSON trade messages, in batch or streaming."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    unix_micros,
    when,
    window,
)

from tradeloom.functions.json_values import json_integer, json_number, json_text
from tradeloom.functions.numbers import floor_div
from tradeloom.functions.timestamps import (
    MICROS_PER_SECOND,
    millis_between,
    parse_date,
    parse_instant,
)
from tradeloom.operators.archive import TRADE_KEY
from tradeloom.operators.messages import parse_json_trades
from tradeloom.operators.reference import INSTRUMENT
from tradeloom.operators.relational import compute_once
from tradeloom.schemas import BUY, SELL

LATE_AFTER_SECONDS = 60
PAIR_WITHIN_SECONDS = 60
PAIR_WINDOWS_PER_BUCKET = 5
DAILY_KEY = ["trade_date", *INSTRUMENT]

PENDING_LEG_SCHEMA = (
    "message_id bigint, arrival_time timestamp, side string, buyer string, seller string, "
    "trade_time string, exchange string, symbol string, price double, volume double"
)


def _typed_fields(
    messages: DataFrame, **readers: Callable[[Column], Column]
) -> DataFrame:
    """Select ``message_id``, ``arrival_time`` and each named JSON field, parsed by its reader."""
    trades = parse_json_trades(messages, variants=readers).select(
        "message_id", "arrival_time", "trade"
    )
    fields = {name: reader(col("trade")[name]) for name, reader in readers.items()}
    return compute_once(trades, **fields).drop("trade")


def _json_date(value: Column) -> Column:
    return parse_date(value.cast("string"))


def _json_instant(value: Column) -> Column:
    return parse_instant(value.cast("string"))


def last_trades(messages: DataFrame) -> DataFrame:
    """Return the latest message by trade time and the ``legs`` count for each instrument."""
    trades = _typed_fields(
        messages,
        exchange=json_text,
        symbol=json_text,
        trade_time=_json_instant,
        price=json_number,
    ).dropna()
    latest = trades.groupBy(*INSTRUMENT).agg(
        F.max(struct("trade_time", "message_id", "price")).alias("last"),
        count("*").alias("legs"),
    )
    return latest.select(
        *INSTRUMENT, "last.message_id", "last.trade_time", "last.price", "legs"
    )


def minute_totals(
    messages: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Aggregate leg count, volume and late arrivals per exchange and minute of trade time."""
    trades = _typed_fields(
        messages, exchange=json_text, trade_time=_json_instant, volume=json_integer
    ).dropna(subset=["exchange", "trade_time"])
    delay_micros = unix_micros("arrival_time") - unix_micros("trade_time")
    totals = trades.groupBy(window("trade_time", "1 minute"), "exchange").agg(
        count("*").alias("legs"),
        coalesce(F.sum("volume"), lit(0)).alias("volume"),
        count_if(delay_micros > late_after_seconds * MICROS_PER_SECOND).alias(
            "late_legs"
        ),
    )
    return totals.select(col("window.start").alias("window_start"), *totals.columns[1:])


def parse_daily_volume_fields(messages: DataFrame) -> DataFrame:
    """Parse the message fields required by ``daily_totals``."""
    return _typed_fields(
        messages,
        trade_date=_json_date,
        exchange=json_text,
        symbol=json_text,
        volume=json_integer,
    )


def daily_totals(legs: DataFrame) -> DataFrame:
    """Aggregate ``legs`` and ``volume`` per day and instrument, skipping null keys and volumes."""
    grouped = legs.select(*DAILY_KEY, "volume").dropna().groupBy(*DAILY_KEY)
    return grouped.agg(count("*").alias("legs"), F.sum("volume").alias("volume"))


def pairable_legs(messages: DataFrame) -> DataFrame:
    """Return buy and sell legs with all fields needed for matching; see ``PENDING_LEG_SCHEMA``."""
    readers = dict.fromkeys(
        ("side", "party", "counterparty", "trade_time", *INSTRUMENT), json_text
    )
    legs = _typed_fields(
        messages, **readers, price=json_number, volume=json_number
    ).dropna()
    is_buy = col("side") == BUY
    party = col("party")
    counterparty = col("counterparty")
    return legs.filter(col("side").isin(BUY, SELL)).select(
        "message_id",
        "arrival_time",
        "side",
        when(is_buy, party).otherwise(counterparty).alias("buyer"),
        when(is_buy, counterparty).otherwise(party).alias("seller"),
        *TRADE_KEY,
    )


def match_new_legs(
    new_legs: DataFrame,
    pending: DataFrame | None = None,
    within_seconds: int = PAIR_WITHIN_SECONDS,
) -> DataFrame:
    """Pair matching buy and sell legs that arrived at most ``within_seconds`` apart.

    At least one leg of each pair comes from ``new_legs``. The join is bucketed by arrival time, so
    duplicates sent hours apart are never compared.
    """
    legs = new_legs.withColumn("is_new", lit(True))
    if pending is not None:
        legs = legs.unionByName(pending.withColumn("is_new", lit(False)))
    keys = [*TRADE_KEY, "buyer", "seller"]
    max_gap = within_seconds * MICROS_PER_SECOND

    def bucket_legs(side: str, alias: str, *offsets: int) -> DataFrame:
        message = struct("message_id", "arrival_time", "is_new").alias(alias)
        times = (unix_micros("arrival_time") + offset for offset in offsets)
        buckets = array(
            *(floor_div(time, PAIR_WINDOWS_PER_BUCKET * max_gap) for time in times)
        )
        bucket = explode(array_distinct(buckets)).alias("stretch")
        return legs.filter(col("side") == side).select(*keys, bucket, message)

    buy_arrival = col("buy.arrival_time")
    sell_arrival = col("sell.arrival_time")
    within_window = (
        F.abs(unix_micros(sell_arrival) - unix_micros(buy_arrival)) <= max_gap
    )
    pairs = bucket_legs(BUY, "buy", 0).join(
        bucket_legs(SELL, "sell", -max_gap, max_gap), [*keys, "stretch"]
    )
    return pairs.filter(
        within_window & (col("buy.is_new") | col("sell.is_new"))
    ).select(
        col("buy.message_id").alias("buy_message_id"),
        col("sell.message_id").alias("sell_message_id"),
        "symbol",
        "buyer",
        "seller",
        millis_between(buy_arrival, sell_arrival).alias("gap_ms"),
    )
