"""Clean and filter symbol lists, then enrich them with quotes to produce tradable instruments."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    regexp_count,
    replace,
    size,
    split,
    when,
)

from tradeloom.functions.json_values import parse_json_object
from tradeloom.functions.text import capitalise, null_if_empty
from tradeloom.operators.relational import (
    compute_once,
    distinct_keys,
    last_per_key,
    top_n_per_key,
)
from tradeloom.schemas import MARKET_FIELDS, SYMBOL_FIELDS, to_ddl

# The characters allowed in a field of a raw symbol list.
CLEAN_CHARACTERS = r"A-Za-z\p{IsWhite_Space}&.()\-"

# The symbol types and request limit for each quote run.
WORK_LIST_TYPES = {"currency": ("currency",), "equity": ("equity", "")}
REQUEST_LIMITS = {"currency": 8_000, "equity": 2_000}

# The fields of a quote service response.
QUOTE_FIELDS = (
    "Currency",
    "FiftydayMovingAverage",
    "LastTradePriceOnly",
    "YearLow",
    "YearHigh",
    "MarketCapitalization",
    "AverageDailyVolume",
)


def is_clean(line: Column) -> Column:
    """Check that every tab-separated field is non-empty and contains only allowed characters."""
    has_empty_field = (
        line.startswith("\t") | line.endswith("\t") | line.contains("\t\t")
    )
    return line.rlike(rf"\A[{CLEAN_CHARACTERS}]++\z") & ~has_empty_field


def clean_symbol_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines that pass ``is_clean`` and convert their tab delimiters to commas."""
    valid_lines = lines.filter(is_clean(col("line")))
    return valid_lines.withColumn("line", replace("line", lit("\t"), lit(",")))


def split_symbol_lines(lines: DataFrame) -> DataFrame:
    """Return ``line_id`` and the symbol fields for comma-separated lines with exactly 12 fields."""
    parsed = compute_once(lines.select("line_id", "line"), fields=split("line", ","))
    fields = (get("fields", i).alias(name) for i, name in enumerate(SYMBOL_FIELDS))
    return parsed.filter(size("fields") == len(SYMBOL_FIELDS)).select(
        "line_id", *fields
    )


def unreadable_symbol_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines from the ``raw`` and ``candidates`` lists, with a ``reason``.

    The reason is ``unclean`` (a raw line failing ``is_clean``) or ``ragged`` (wrong field count).
    """
    is_raw = col("list_name") == "raw"
    line = col("line")
    n_fields = regexp_count(line, when(is_raw, "\t").otherwise(",")) + 1
    reason = when(is_raw & ~is_clean(line), "unclean")
    tagged = lines.withColumn(
        "reason", reason.when(n_fields != len(SYMBOL_FIELDS), "ragged")
    )
    return tagged.filter(
        col("list_name").isin("raw", "candidates") & col("reason").isNotNull()
    )


def quote_candidates(lines: DataFrame, types: Sequence[str]) -> DataFrame:
    """Parse 12-field symbol lines, keeping those with a name, an exchange and one of ``types``."""
    has_required_fields = (col("name") != "") & (col("exchange") != "")
    return split_symbol_lines(lines).filter(
        has_required_fields & col("type").isin(*types)
    )


def unquoted_symbols(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return candidates whose symbol is not in ``existing``, regardless of exchange."""
    return candidates.join(distinct_keys(existing, "symbol"), "symbol", "left_anti")


def work_lists(
    lines: DataFrame, existing: DataFrame, limits: Mapping[str, int] = REQUEST_LIMITS
) -> DataFrame:
    """Return the first unquoted candidates per ``work_list``, up to its limit, by ``position``."""
    type_to_list = {
        symbol_type: name for name in limits for symbol_type in WORK_LIST_TYPES[name]
    }
    pending = unquoted_symbols(quote_candidates(lines, list(type_to_list)), existing)
    assigned = pending.withColumn("work_list", col("type")).replace(
        type_to_list, subset="work_list"
    )
    limit = coalesce(*(when(col("work_list") == name, n) for name, n in limits.items()))
    ranked = top_n_per_key(assigned, ["work_list"], ["line_id"], max(limits.values()))
    return ranked.filter(col("position") <= limit)


def mark_present(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Add a ``present`` flag indicating whether each candidate's symbol is in ``existing``."""
    lookup = distinct_keys(existing, "symbol").withColumn("present", lit(True))
    return candidates.join(lookup, "symbol", "left").fillna({"present": False})


def audit_loads(
    loads: Mapping[str, tuple[DataFrame, DataFrame]], existing: DataFrame
) -> DataFrame:
    """Return one row of counts per load. ``loads`` maps names to (input lines, accepted rows)."""
    inputs = (
        lines.select(lit(name).alias("load_name")) for name, (lines, _) in loads.items()
    )
    accepted = (
        df.select(lit(n).alias("load_name"), "symbol") for n, (_, df) in loads.items()
    )
    present = col("present")
    counts = (
        reduce(DataFrame.union, inputs)
        .unionByName(
            mark_present(reduce(DataFrame.union, accepted), existing),
            allowMissingColumns=True,
        )
        .groupBy("load_name")
        .agg(
            count_if(present.isNull()).alias("lines_read"),
            count(present).alias("accepted"),
            count_if(present).alias("already_present"),
            count_if(~present).alias("pending"),
        )
    )
    load_names = existing.sparkSession.tvf.explode(lit(list(loads))).toDF("load_name")
    return load_names.join(counts, "load_name", "left").fillna(0)


def quote_history(responses: DataFrame) -> DataFrame:
    """Extract ``seq``, ``symbol``, ``currency`` and market fields from each response with a quote.

    The price is the 50-day moving average, falling back to the last trade price. Empty values
    become null.
    """
    quote_type = f"struct<{to_ddl(dict.fromkeys(QUOTE_FIELDS, 'string'))}>"
    body = parse_json_object(
        col("body"), {"query": f"struct<results struct<quote {quote_type}>>"}
    )
    parsed = compute_once(responses, quote=body["query"]["results"]["quote"])
    currency, moving_avg, last_trade, *other_cols = (
        null_if_empty(col("quote")[name]) for name in QUOTE_FIELDS
    )
    market_cols = zip(
        [coalesce(moving_avg, last_trade), *other_cols], MARKET_FIELDS, strict=True
    )
    return parsed.filter(col("quote").isNotNull()).select(
        "seq",
        col("request_key").alias("symbol"),
        currency.alias("currency"),
        *(value.alias(name) for value, name in market_cols),
    )


def flag_latest_quotes(history: DataFrame) -> DataFrame:
    """Flag each symbol's latest quote as ``newest``.

    The join key is the unique ``seq``, so frequently quoted symbols do not cause skew.
    """
    latest = history.groupBy("symbol").agg(
        F.max("seq").alias("seq"), lit(True).alias("newest")
    )
    return history.join(latest.drop("symbol"), "seq", "left").fillna({"newest": False})


def latest_quotes(responses: DataFrame) -> DataFrame:
    """Return the latest quote for each symbol, ignoring failed responses."""
    return last_per_key(quote_history(responses), ["symbol"], "seq")


def _with_quote(symbols: DataFrame, quotes: DataFrame) -> DataFrame:
    enriched = symbols.drop("currency", *MARKET_FIELDS).join(quotes, "symbol")
    return enriched.withColumn("type", capitalise(col("type"))).select(*symbols.columns)


def attach_quotes(candidates: DataFrame, quotes: DataFrame) -> DataFrame:
    """Enrich new symbols with initial market data, dropping those without a quote.

    For currency symbols, ``unit`` is set to the quoted currency. Empty fields become null.
    """
    unit = when(col("type") == "Currency", col("currency")).otherwise(col("unit"))
    enriched = _with_quote(candidates, quotes).withColumn("unit", unit)
    return enriched.withColumns(
        {name: null_if_empty(col(name)) for name in SYMBOL_FIELDS}
    )


def refresh_quotes(symbols: DataFrame, quotes: DataFrame) -> DataFrame:
    """Update the currency and market data of stored symbols, dropping those without a quote."""
    return _with_quote(symbols, quotes)
