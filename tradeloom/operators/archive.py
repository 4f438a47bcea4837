"""Repair, reconciliation and trading summaries over the archive of trade legs.

Every grouping uses map-side partial aggregation, and windows run over daily totals only, so no
single task receives all rows for a skewed bank, symbol or group of duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    min_by,
    pmod,
    rint,
    struct,
    substring_index,
    unix_date,
    unix_micros,
    upper,
    when,
    xxhash64,
)

from tradeloom.functions.encoding import SUPPORTED_CURRENCIES, institution, weight_text
from tradeloom.functions.numbers import is_finite, to_number
from tradeloom.functions.text import has_text
from tradeloom.functions.timestamps import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    micros_to_date,
    millis_between,
    utc_date,
)
from tradeloom.operators.features import encode_weights
from tradeloom.operators.reference import INSTRUMENT, usable_symbols
from tradeloom.operators.relational import compute_once, first_per_key, task_shard
from tradeloom.operators.statistics import quantile_summary
from tradeloom.schemas import BUY, SELL, WEIGHT_FIELDS, WIRE_FIELDS

TURNOVER_DIMENSIONS = ("exchange", "country", "type", "category")

# Legs have no trade id, so these fields form the composite key of a trade.
TRADE_KEY = ("trade_time", "exchange", "symbol", "price", "volume")

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8 percent.
SKETCH_BITS = 14

AVERAGE_DAYS = 50

_BANKS = ("party", "counterparty")
_BANK_WEIGHTS = ("party_weight", "counterparty_weight")


def _filter_not_null(legs: DataFrame, *columns: str) -> DataFrame:
    """Drop legs with a null in ``columns``. Unlike ``dropna``, this is pushed down to Parquet."""
    return legs.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def _null_bitmask() -> Column:
    """Return a bitmask with one bit set for each null wire field."""
    bits = (f"if(`{name}` IS NULL, {1 << i}, 0)" for i, name in enumerate(WIRE_FIELDS))
    return expr(" + ".join(bits))


def _is_blank() -> Column:
    return expr(" AND ".join(f"`{name}` IS NULL" for name in WIRE_FIELDS))


def blank_legs(legs: DataFrame) -> DataFrame:
    """Return the rows in which every wire field is null."""
    return legs.filter(_is_blank())


def deduplicate_legs(legs: DataFrame) -> DataFrame:
    """Keep the earliest row of each leg, with its number of ``copies`` and ``last_arrival``."""
    # Spark uses a sort aggregate here; with trade_time first, most comparisons end at that field.
    group_cols = sorted(WIRE_FIELDS, key=lambda name: name != "trade_time")
    deduplicated_legs = (
        legs.filter(~_is_blank())
        .groupBy(*group_cols)
        .agg(
            F.min(struct("arrival_time", "row_id")).alias("first"),
            count("*").alias("copies"),
            F.max("arrival_time").alias("last_arrival"),
        )
    )
    return deduplicated_legs.select(
        "first.row_id", "first.arrival_time", *WIRE_FIELDS, "copies", "last_arrival"
    )


def distinct_legs(legs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate replayed or resent legs and select ``columns``.

    The other wire fields are shuffled as a 128-bit fingerprint instead of several hundred bytes.
    """
    other_cols = [name for name in WIRE_FIELDS if name not in columns]
    hash_cols = (
        xxhash64(lit(i), _null_bitmask(), *other_cols).alias(f"half_{i}")
        for i in range(2)
    )
    return legs.select(*hash_cols, *columns).distinct().select(*columns)


def reconcile_trades(legs: DataFrame) -> DataFrame:
    """Return one row per trade, with its number of distinct ``legs`` and reconciliation ``status``.

    A buy and a sell leg are ``matched`` if they agree on buyer and seller, else ``party_mismatch``.
    A trade with one leg is ``single``, and anything else is ``irregular``.
    """
    unique_legs = (
        _filter_not_null(legs, *TRADE_KEY)
        .groupBy(*TRADE_KEY, "side", "party", "counterparty")
        .agg(F.min("row_id").alias("row_id"))
    )

    def get_parties(side: str, buyer_col: str, seller_col: str) -> Column:
        pair = struct(col(buyer_col).alias("buyer"), col(seller_col).alias("seller"))
        return F.max(when(col("side") == side, pair))

    trades = unique_legs.groupBy(*TRADE_KEY).agg(
        F.min("row_id").alias("first_row_id"),
        count("*").alias("legs"),
        get_parties(BUY, "party", "counterparty").alias("bought"),
        get_parties(SELL, "counterparty", "party").alias("sold"),
    )
    buy_leg, sell_leg = col("bought"), col("sold")
    status = (
        when(col("legs") == 1, "single")
        .when((col("legs") > 2) | buy_leg.isNull() | sell_leg.isNull(), "irregular")
        .when(
            (buy_leg["buyer"] == sell_leg["buyer"])
            & (buy_leg["seller"] == sell_leg["seller"]),
            "matched",
        )
        .otherwise("party_mismatch")
    )
    return trades.select(
        "first_row_id", "trade_time", *INSTRUMENT, "legs", status.alias("status")
    )


def _validate_bank_weights(legs: DataFrame) -> DataFrame:
    """Keep legs with both banks and numeric weights; flag as ``sound`` if weights match names."""
    weights = {name: to_number(col(name)) for name in _BANK_WEIGHTS}
    party_matches, counterparty_matches = (
        weight_text(institution(col(bank_col))).cast("double") == reported_weight
        for bank_col, reported_weight in zip(_BANKS, weights.values())
    )
    validated_legs = compute_once(
        _filter_not_null(legs, *_BANKS),
        sound=party_matches & counterparty_matches,
        **weights,
    )
    return _filter_not_null(validated_legs, *weights)


def find_misnamed_legs(legs: DataFrame) -> DataFrame:
    """Return legs whose bank names do not match their weights, with names from the opposite leg.

    The opposite leg is the trade's first leg on the other side with valid names and swapped
    weights. The repaired names and ``twin_row_id`` are null if there is none.
    """
    validated_legs = _validate_bank_weights(
        _filter_not_null(legs, *TRADE_KEY).filter(col("side").isin(BUY, SELL))
    )
    swapped_legs = validated_legs.filter("sound").select(
        *TRADE_KEY,
        when(col("side") == BUY, SELL).otherwise(BUY).alias("side"),
        col("counterparty_weight").alias("party_weight"),
        col("party_weight").alias("counterparty_weight"),
        col("counterparty").alias("repaired_party"),
        col("party").alias("repaired_counterparty"),
        col("row_id").alias("twin_row_id"),
    )
    join_keys = [*TRADE_KEY, "side", *_BANK_WEIGHTS]
    opposite_legs = first_per_key(swapped_legs, join_keys, "twin_row_id")
    repaired_legs = validated_legs.filter(~col("sound")).join(
        opposite_legs, join_keys, "left"
    )
    return repaired_legs.select(
        "row_id", *_BANKS, *swapped_legs.columns[len(join_keys) :]
    )


def recompute_weights(
    legs: DataFrame, currencies: Sequence[str] = SUPPORTED_CURRENCIES
) -> DataFrame:
    """Return ``row_id`` and weights re-encoded from each leg's names; null where the name is null.

    If a bank's numeric weight does not match its name, the name is assumed to be wrong and the
    reported weight is kept.
    """

    def resolve_weight(weight_col: str) -> Column:
        new_weight = col(weight_col)
        if weight_col in _BANK_WEIGHTS:
            reported_weight = col("sent")[weight_col]
            is_misnamed = (reported_weight != new_weight) & (
                to_number(reported_weight) != new_weight.try_cast("double")
            )
            new_weight = when(is_misnamed, reported_weight).otherwise(new_weight)
        return when(
            col(weight_col.removesuffix("_weight")).isNotNull(), new_weight
        ).alias(weight_col)

    with_reported_weights = legs.withColumn("sent", struct(*_BANK_WEIGHTS))
    return encode_weights(with_reported_weights, currencies).select(
        "row_id", *map(resolve_weight, WEIGHT_FIELDS)
    )


def daily_positions(legs: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Compute daily positions per bank and instrument.

    Returns the number of ``legs``, volume ``bought`` and ``sold``, and cumulative ``net_position``.
    ``attributes`` are extra columns to keep, which must be functionally dependent on the bank and
    instrument.
    """
    position_keys = ["party", *INSTRUMENT]
    required_cols = [*position_keys, "trade_date", "side", "volume"]
    valid_legs = _filter_not_null(legs, *required_cols).filter(
        col("side").isin(BUY, SELL)
    )

    def sum_volume(side: str) -> Column:
        return F.sum(when(col("side") == side, col("volume")).otherwise(0))

    daily_totals = (
        distinct_legs(valid_legs, [*required_cols, *attributes])
        .groupBy(*position_keys, "trade_date", *attributes)
        .agg(
            count("*").alias("legs"),
            sum_volume(BUY).alias("bought"),
            sum_volume(SELL).alias("sold"),
        )
    )
    cumulative_window = Window.partitionBy(*position_keys).orderBy("trade_date")
    return daily_totals.withColumn(
        "net_position", F.sum(col("bought") - col("sold")).over(cumulative_window)
    )


def price_bars(legs: DataFrame) -> DataFrame:
    """Compute OHLC prices, volume, VWAP and a 50-day moving average per instrument and UTC day.

    Legs are deduplicated so each trade counts once. Trades need a finite price and volume >= 1.
    """
    price, volume = col("price"), col("volume")
    priced_legs = _filter_not_null(legs, *TRADE_KEY).filter(
        is_finite(price) & (volume >= 1)
    )
    sort_key = struct("trade_time", "price")
    daily_bars = (
        priced_legs.select(*TRADE_KEY)
        .distinct()
        .groupBy(*INSTRUMENT, utc_date(col("trade_time")).alias("trade_day"))
        .agg(
            count("*").alias("trades"),
            F.min(sort_key)["price"].alias("open_price"),
            F.max(price).alias("high_price"),
            F.min(price).alias("low_price"),
            F.max(sort_key)["price"].alias("close_price"),
            F.sum(volume).alias("volume"),
            (F.sum(price * volume) / F.sum(volume)).alias("vwap"),
        )
    )
    instrument_window = Window.partitionBy(*INSTRUMENT).orderBy(unix_date("trade_day"))
    rolling_window = instrument_window.rangeBetween(1 - AVERAGE_DAYS, 0)
    return daily_bars.withColumn(
        "fifty_day_average", avg("close_price").over(rolling_window)
    )


def _legs_with_turnover(legs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate priced legs, keeping ``columns``; upper-case ``currency`` and add ``turnover``."""
    priced_legs = _filter_not_null(legs, "currency", "volume", "price").filter(
        is_finite(col("price"))
    )
    unique_legs = distinct_legs(priced_legs, [*columns, "currency", "price", "volume"])
    turnover = F.abs(col("price") * col("volume"))
    return unique_legs.withColumns(
        {"currency": upper("currency"), "turnover": turnover}
    )


def turnover_breakdown(
    legs: DataFrame, dimensions: Sequence[str] = TURNOVER_DIMENSIONS
) -> DataFrame:
    """Total legs, volume and turnover per day and currency, overall (``all``) and by dimension."""
    members = {"all": lit("")} | {name: coalesce(name, lit("")) for name in dimensions}
    groups = (
        struct(lit(name).alias("dimension"), member.alias("member"))
        for name, member in members.items()
    )
    turnover_df = _legs_with_turnover(
        _filter_not_null(legs, "trade_date"), ["trade_date", *dimensions]
    )
    return (
        turnover_df.select("*", inline(array(*groups)))
        .groupBy("trade_date", "currency", "dimension", "member")
        .agg(
            count("*").alias("legs"),
            F.sum("volume").alias("volume"),
            F.sum("turnover").alias("turnover"),
        )
    )


def cleared_turnover(legs: DataFrame, ccps: DataFrame) -> DataFrame:
    """Compute turnover and the top institution's share of legs per clearing house and currency.

    Legs without a clearing house are grouped under an empty string.
    """
    institution_totals = (
        _legs_with_turnover(_filter_not_null(legs, "party"), ["ccp", "party"])
        .fillna({"ccp": ""})
        .groupBy("ccp", "currency", institution(col("party")).alias("institution"))
        .agg(count("*").alias("legs"), F.sum("turnover").alias("turnover"))
    )
    ccp_totals = institution_totals.groupBy("ccp", "currency").agg(
        F.sum("legs").alias("legs"),
        F.sum("turnover").alias("turnover"),
        count("*").alias("institutions"),
        min_by("institution", struct(-col("legs"), "institution")).alias(
            "top_institution"
        ),
        (F.max("legs") / F.sum("legs")).alias("top_share"),
    )
    ccp_lookup = ccps.select(col("bic_code").alias("ccp"), "full_name", "authority")
    return ccp_totals.join(ccp_lookup, "ccp", "left").select(
        "ccp", "currency", "full_name", "authority", *ccp_totals.columns[2:]
    )


def opening_hours(exchanges: DataFrame) -> DataFrame:
    """Map each symbol ``suffix`` to its ``exchange``, with hours and UTC offset in microseconds."""
    hour_cols = {"opens": "open_hour", "closes": "close_hour", "shift": "utc_offset"}
    micros_cols = (
        rint(to_number(col(source_col)) * MICROS_PER_HOUR)
        .try_cast("bigint")
        .alias(name)
        for name, source_col in hour_cols.items()
    )
    with_suffix = exchanges.filter(has_text(col("suffix")))
    valid_hours = with_suffix.select("suffix", "exchange", *micros_cols).dropna()
    return first_per_key(valid_hours, ["suffix"], "exchange")


def trading_hours_counts(legs: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Count legs before, during and after trading hours, per exchange and local date."""
    suffix = concat(lit("."), substring_index("symbol", ".", -1))
    valid_legs = _filter_not_null(legs, "trade_time").filter(
        col("symbol").contains(".")
    )
    with_suffix = valid_legs.select("trade_time", suffix.alias("suffix"))
    with_hours = with_suffix.join(opening_hours(exchanges), "suffix")
    local_micros = unix_micros("trade_time") + col("shift")
    time_of_day = pmod(local_micros, lit(MICROS_PER_DAY))
    has_opened = time_of_day >= col("opens")
    has_closed = time_of_day >= col("closes")
    return with_hours.groupBy(
        "exchange", micros_to_date(local_micros).alias("local_date")
    ).agg(
        count("*").alias("legs"),
        count_if(~has_opened).alias("before_open"),
        count_if(has_opened & ~has_closed).alias("in_hours"),
        count_if(has_opened & has_closed).alias("after_close"),
    )


def price_breaches(legs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return legs priced ``below`` or ``above`` their instrument's yearly range, if it has one."""
    price = col("price")
    low = col("year_low")
    high = col("year_high")
    ranges = usable_symbols(symbols).select(
        *INSTRUMENT,
        to_number(low).alias("year_low"),
        to_number(high).alias("year_high"),
    )
    priced_legs = legs.filter(is_finite(price)).join(
        ranges.filter(low <= high), INSTRUMENT
    )
    breach = when(price < low, "below").otherwise("above")
    return priced_legs.filter(~price.between(low, high)).select(
        "row_id", *INSTRUMENT, price, low, high, breach.alias("breach")
    )


def daily_distincts(legs: DataFrame) -> DataFrame:
    """Count ``legs`` per day exactly, and estimate distinct banks, instruments and bank pairs.

    The cumulative distinct bank count merges daily HLL sketches instead of rescanning earlier days.
    """

    def build_sketch(*columns: Column, condition: Column) -> Column:
        return hll_sketch_agg(when(condition, xxhash64(*columns)), SKETCH_BITS)

    party, counterparty, exchange, symbol = map(
        col, ("party", "counterparty", *INSTRUMENT)
    )
    bank_pair = least(party, counterparty), greatest(party, counterparty)
    has_instrument = exchange.isNotNull() & symbol.isNotNull()
    shard_sketches = (
        _filter_not_null(legs, "trade_date")
        .withColumn("shard", task_shard())
        .groupBy("trade_date", "shard")
        .agg(
            count("*").alias("legs"),
            build_sketch(party, condition=party.isNotNull()).alias("parties"),
            build_sketch(exchange, symbol, condition=has_instrument).alias(
                "instruments"
            ),
            build_sketch(
                *bank_pair, condition=party.isNotNull() & counterparty.isNotNull()
            ).alias("bank_pairs"),
        )
    )
    daily_sketches = shard_sketches.groupBy("trade_date").agg(
        F.sum("legs").alias("legs"),
        *(hll_union_agg(c).alias(c) for c in shard_sketches.columns[3:]),
    )
    cumulative_window = Window.orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sketches = daily_sketches.withColumn(
        "parties_to_date", hll_union_agg("parties").over(cumulative_window)
    )
    estimates = {name: hll_sketch_estimate(name) for name in sketches.columns[2:]}
    return sketches.withColumns(estimates)


def arrival_delays(legs: DataFrame) -> DataFrame:
    """Compute exact min and max and approximate quantiles of trade-to-arrival delay by exchange."""
    delay = millis_between(col("trade_time"), col("arrival_time"))
    delays = _filter_not_null(legs, "exchange", "trade_time").withColumn("delay", delay)
    quantiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    summary = quantile_summary(delays, "exchange", "delay", quantiles)
    return summary.withColumnsRenamed({"lowest": "min_ms", "highest": "max_ms"})
