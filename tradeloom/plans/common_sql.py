"""DuckDB expressions and subqueries shared by the plans' SQL equivalents."""

FEATURE_NAMES = "['exchange', 'party', 'country', 'currency']"
FEATURE_WEIGHTS = (
    "exchange_weight",
    "party_weight",
    "country_weight",
    "currency_weight",
)
SYMBOL_COLUMNS = (
    "symbol name exchange type category currency unit "
    "last_price year_low year_high market_capitalisation average_daily_volume"
).split()
CENTERS = """[
    [0.75, 0.78, 0.75, 0], [0.75, 0.7, 0.72, 0.7], [0.8, 0.85, 0.72, 0.7],
    [0.75, 0.78, 0.85, 0.85], [0.75, 0.78, 0.1, 0]
]::DOUBLE[][]"""


def number(text: str) -> str:
    """Parse a decimal string as a double, or null if it is invalid or non-finite."""
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def code(text: str) -> str:
    """Encode a string as concatenated decimal UTF-16 code units; null and ``OTHER`` give ``''``."""
    return f"""CASE WHEN coalesce(upper({text}), '') IN ('', 'OTHER') THEN '' ELSE ltrim(
        array_to_string(list_transform(regexp_extract_all({text}, '(?s).'), lambda c:
            CASE WHEN unicode(c) < 65536 THEN printf('%03d', unicode(c))
            ELSE printf('%d%d', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024) END), ''),
        '0') END"""


def numeric_id(text: str) -> str:
    """Cast a string's ``code`` to a double, or null if the code is empty."""
    return f"try_cast({code(text)} AS DOUBLE)"


def weight(text: str) -> str:
    """Encode a string as a feature weight, formatted as a decimal string."""
    return f"if(coalesce({text}, '') = '', '0.00000000001', '0.' || {code(text)})"


def bucket(currency: str) -> str:
    """Uppercase major currency codes and map all other values to ``OTHER``."""
    major_currencies = "('USD', 'AUD', 'GBP', 'YEN', 'EUR', 'CAD')"
    return f"if(upper({currency}) IN {major_currencies}, upper({currency}), 'OTHER')"


def utc(timestamp: str) -> str:
    """Convert a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def batch_end(batch_seconds: int = 5) -> str:
    """Compute the end time of the batch containing ``arrival_time``."""
    batch_micros = batch_seconds * 1_000_000
    return f"make_timestamp((epoch_us(arrival_time) // {batch_micros} + 1) * {batch_micros})"


def valid_json(text: str) -> str:
    """Return the string if it is valid JSON, otherwise null."""
    return f"CASE WHEN json_valid({text}) THEN {text} END"


def field(name: str) -> str:
    """Extract a field of ``doc`` as a string, regardless of its JSON type."""
    return f"json_extract_string(doc, '$.{name}')"


def field_type(name: str) -> str:
    """Return the JSON type of a field of ``doc``."""
    return f"json_type(doc, '$.{name}')"


def text_field(name: str) -> str:
    """Extract a field of ``doc`` if it is a JSON string, otherwise null."""
    return f"CASE WHEN {field_type(name)} = 'VARCHAR' THEN {field(name)} END"


def number_field(name: str) -> str:
    """Extract a field of ``doc`` if it is a JSON number, otherwise null."""
    return f"CASE WHEN {field_type(name)} <> 'VARCHAR' THEN {number(field(name))} END"


def integer_field(name: str) -> str:
    """Extract a field of ``doc`` if it is a JSON integer that fits in a BIGINT, otherwise null."""
    return f"CASE WHEN {field_type(name)} LIKE '%BIGINT' THEN try_cast({field(name)} AS BIGINT) END"


TRADE_DATE = rf"""CASE WHEN regexp_full_match({field("trade_date")}, '\d\d\d\d-\d\d-\d\d')
    THEN try_cast({field("trade_date")} AS DATE) END"""

TRADE_TIME = rf"""CASE WHEN regexp_full_match({field("trade_time")},
        '\d\d\d\d-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z')
    THEN try_cast({field("trade_time")} AS TIMESTAMP) END"""

PARSED_MESSAGES = f"""(
    SELECT *, {field("price")} IS NOT NULL AND list_count(features) = 4 AS accepted FROM (
        SELECT *, {batch_end()} AS batch_end,
               [{", ".join(number(field(name)) for name in FEATURE_WEIGHTS)}] AS features
        FROM (SELECT *, {valid_json("value")} AS doc FROM messages)
    )
)"""
TRADE_OBJECTS = (
    f"(FROM {PARSED_MESSAGES} WHERE topic = 'trades' AND json_type(doc) = 'OBJECT')"
)
TRADE_VECTORS = f"(FROM {PARSED_MESSAGES} WHERE topic = 'trades' AND accepted)"
TRADE_COORDINATES = f"""(
    SELECT batch_end, unnest({FEATURE_NAMES}) AS feature, unnest(features) AS x FROM {TRADE_VECTORS}
)"""

PARSED_LINES = f"""(
    SELECT *, CASE WHEN line LIKE '[%]' AND len(numbers) = 4 AND list_count(numbers) = 4
              THEN numbers END AS features
    FROM (SELECT *, [{number("x")} FOR x IN string_split(line[2:-2], ',')] AS numbers
          FROM vector_lines)
)"""

VALID_BANKS = """(FROM banks WHERE swift <> '' AND NOT contains(swift, '"'))"""
TRADABLE_SYMBOLS = "(FROM symbols WHERE currency <> '')"
DEDUPLICATED_BANKS = (
    f"(FROM {VALID_BANKS} QUALIFY bank_id = min(bank_id) OVER (PARTITION BY swift))"
)
DEDUPLICATED_SYMBOLS = f"""(
    FROM {TRADABLE_SYMBOLS} QUALIFY symbol_id = min(symbol_id) OVER (PARTITION BY exchange, symbol)
)"""
