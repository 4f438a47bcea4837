"""Field lists and table schemas shared by every job."""

from collections.abc import Mapping


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a Spark DDL schema string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in fields.items()
    )


# The dimensions of a trade's feature vector, in order, and their weight columns.
FEATURES = ("exchange", "party", "country", "currency")
FEATURE_WEIGHTS = tuple(f"{feature}_weight" for feature in FEATURES)

# The trade specification: field types, optional fields and allowed sides.
TRADE_FIELDS = {
    "trade_date": "date",
    "trade_time": "timestamp",
    "party": "string",
    "counterparty": "string",
    "ccp": "string",
    "exchange": "string",
    "symbol": "string",
    "currency": "string",
    "side": "string",
    "type": "string",
    "category": "string",
    "price": "double",
    "volume": "bigint",
    "unit": "string",
}
OPTIONAL_TRADE_FIELDS = ("ccp", "unit")
BUY, SELL = "B", "S"

# Extra fields added by the producer: the maximum known IDs and the category weights.
MAX_ID_FIELDS = (
    "max_bank",
    "max_symbol",
    "max_country",
    "max_currency",
    "max_exchange",
)
WEIGHT_FIELDS = (
    "party_weight",
    "counterparty_weight",
    "exchange_weight",
    "country_weight",
    "symbol_weight",
    "currency_weight",
)
WIRE_FIELDS = {
    **TRADE_FIELDS,
    "country": "string",
    **dict.fromkeys(MAX_ID_FIELDS, "double"),
    **dict.fromkeys(WEIGHT_FIELDS, "string"),
}
ARCHIVE_FIELDS = WIRE_FIELDS | dict.fromkeys(WEIGHT_FIELDS, "double")
CONSOLIDATED_SCHEMA = (
    f"origin string, source_id bigint, arrival_time timestamp, {to_ddl(ARCHIVE_FIELDS)}"
)

# Topic names: live JSON trades, JSON test traffic, comma-separated trades and cluster reports.
TRADES_TOPIC = "trades"
TEST_TOPIC = "ttrades"
DELIMITED_TOPIC = "flat_trades"
REPORT_TOPIC = "kmstats"

BANK_FIELDS = ("name", "country", "city", "branch", "swift")
LISTING_FIELDS = ("symbol", "name", "exchange", "type", "category", "currency", "unit")
MARKET_FIELDS = (
    "last_price",
    "year_low",
    "year_high",
    "market_capitalisation",
    "average_daily_volume",
)
SYMBOL_FIELDS = LISTING_FIELDS + MARKET_FIELDS

# The header row of each input CSV dataset.
CSV_HEADERS = {
    "banks": ["name", "country", "city", "branch", "swift"],
    "ccps": ["BICCode", "FullName", "CountryCode", "Authority"],
    "exchanges": ["Country", "Exchange", "Suffix", "Open", "Close", "Offset"],
    "symbols": [
        "Symbol",
        "Name",
        "Exchange",
        "Type",
        "Category",
        "Currency",
        "Unit",
        "LastPrice",
        "YearLow",
        "YearHigh",
        "MarketCapitalisation",
        "AverageDailyVolume",
    ],
}

# Alternative column names used in tables written by this library's own jobs.
SOURCE_COLUMN_ALIASES = {
    "trade_legs": {"row_id": "message_id"},
    "banks": {"bank_id": "line_id"},
    "symbols": {
        "symbol_id": "line_id",
        **dict(zip(SYMBOL_FIELDS, CSV_HEADERS["symbols"])),
    },
    "ccps": dict(zip(("bic_code", "full_name", "country_code"), CSV_HEADERS["ccps"])),
    "exchanges": {"open_hour": "Open", "close_hour": "Close", "utc_offset": "Offset"},
}

BANK_SCHEMA = to_ddl(dict.fromkeys(BANK_FIELDS, "string"))
SYMBOL_SCHEMA = to_ddl(dict.fromkeys(SYMBOL_FIELDS, "string"))

TABLE_SCHEMAS = {
    "messages": (
        "message_id bigint, topic string, partition_no int, offset_no bigint, "
        "arrival_time timestamp, message_key string, value string"
    ),
    "trade_legs": f"row_id bigint, arrival_time timestamp, {to_ddl(WIRE_FIELDS)}",
    "executions": (
        "execution_id bigint, trade_time timestamp, party string, counterparty string, "
        "ccp string, exchange string, symbol string, side string, price double, volume bigint"
    ),
    "banks": f"bank_id bigint, {BANK_SCHEMA}",
    "symbols": f"symbol_id bigint, {SYMBOL_SCHEMA}",
    "ccps": "bic_code string, full_name string, country_code string, authority string",
    "exchanges": (
        "exchange string, country string, suffix string, "
        "open_hour string, close_hour string, utc_offset string"
    ),
    "reference_lines": (
        "line_id bigint, dataset string, file_name string, line_no bigint, line string"
    ),
    "symbol_lines": "line_id bigint, list_name string, line string",
    "quote_responses": "seq bigint, request_key string, body string",
    "crawl_responses": "seq bigint, kind string, request_key string, path string, body string",
    "vector_lines": "line_id bigint, file_name string, arrival_time timestamp, line string",
}
