"""DuckDB SQL equivalents of the streaming plans, evaluated over the full message log."""

from tradeloom.plans.common_sql import (
    PARSED_LINES,
    TRADE_COORDINATES,
    TRADE_DATE,
    TRADE_OBJECTS,
    TRADE_TIME,
    TRADE_VECTORS,
    DEDUPLICATED_BANKS,
    DEDUPLICATED_SYMBOLS,
    batch_end,
    field,
    field_type,
    integer_field,
    number,
    number_field,
    text_field,
    utc,
)
from tradeloom.plans.messages_sql import BATCH_COUNTS
from tradeloom.schemas import MAX_ID_FIELDS, WEIGHT_FIELDS, WIRE_FIELDS

_TEXT_FIELDS = (
    "party counterparty ccp exchange symbol currency side type category".split()
)
_LEG_MATCH_FIELDS = "trade_time exchange symbol side party counterparty".split()

_TOKENS = f"""(
    SELECT {batch_end(10)} AS batch_end, unnest(string_split(rtrim(value, ','), ',')) AS token
    FROM messages WHERE topic = 'flat_trades' AND rtrim(value, ',') <> ''
)"""

ARCHIVE_TRADES = f"""
SELECT message_id, {TRADE_DATE} AS trade_date, {TRADE_TIME} AS trade_time,
       {", ".join(f"{field(name)} AS {name}" for name in _TEXT_FIELDS)},
       {number_field("price")} AS price, {integer_field("volume")} AS volume,
       {field("unit")} AS unit, {field("country")} AS country,
       {", ".join(f"{number_field(name)} AS {name}" for name in MAX_ID_FIELDS)},
       {", ".join(f"{number(field(name))} AS {name}" for name in WEIGHT_FIELDS)}
FROM {TRADE_VECTORS}
"""

ROUTE_BY_TOPIC = """
SELECT message_id, topic, partition_no, offset_no, message_key, value
FROM messages WHERE value <> ''
"""

STREAM_ENRICH_TRADES = f"""
SELECT message_id, party.name AS party_name, party.city AS party_city,
       other.name AS counterparty_name, listed.name AS symbol_name, listed.last_price,
       ccps.full_name AS ccp_name
FROM {TRADE_OBJECTS}
LEFT JOIN {DEDUPLICATED_BANKS} party ON party.swift = {field("party")}
LEFT JOIN {DEDUPLICATED_BANKS} other ON other.swift = {field("counterparty")}
LEFT JOIN {DEDUPLICATED_SYMBOLS} listed
       ON listed.exchange = {field("exchange")} AND listed.symbol = {field("symbol")}
LEFT JOIN ccps ON bic_code = {field("ccp")}
"""

STREAM_DROP_RESENT = """
SELECT DISTINCT topic, value FROM messages WHERE topic IN ('trades', 'ttrades') AND value <> ''
"""

STREAM_PAIR_LEGS = f"""
WITH legs AS (
    SELECT message_id, epoch_us(arrival_time) AS arrival,
           {", ".join(f"{text_field(name)} AS {name}" for name in _LEG_MATCH_FIELDS)},
           {number_field("price")} AS price, {number_field("volume")} AS volume
    FROM {TRADE_OBJECTS}
)
SELECT b.message_id AS buy_message_id, s.message_id AS sell_message_id, symbol,
       b.party AS buyer, s.party AS seller, floor((s.arrival - b.arrival) / 1000)::BIGINT AS gap_ms
FROM legs b JOIN legs s USING (trade_time, exchange, symbol, price, volume)
WHERE b.side = 'B' AND s.side = 'S' AND b.party = s.counterparty AND s.party = b.counterparty
  AND abs(s.arrival - b.arrival) <= 60000000
"""

WRITE_VECTOR_BATCHES = f"SELECT batch_end, features FROM {TRADE_VECTORS}"

READ_VECTOR_FOLDER = f"""
SELECT line_id, file_name, features, if(features IS NULL, line, NULL) AS bad_line
FROM {PARSED_LINES}
"""

STREAM_TOKEN_COUNTS = f"""
SELECT batch_end, token, count(*) AS occurrences FROM {_TOKENS} GROUP BY batch_end, token
"""

SLIDING_TOKEN_COUNTS = f"""
SELECT window_end - INTERVAL 60 SECOND AS window_start, window_end, token, count(*) AS occurrences
FROM (SELECT token, batch_end + to_seconds(unnest(range(0, 60, 10))) AS window_end FROM {_TOKENS})
GROUP BY window_end, token
"""

CLOSE_ARRIVAL_WINDOWS = SLIDING_TOKEN_COUNTS

RUNNING_TOPIC_COUNTS = """
SELECT topic, count(*) AS topic_count, (sum(count(*)) OVER ())::BIGINT AS total_count
FROM messages WHERE value <> '' GROUP BY topic
"""

TOPIC_READ_PROGRESS = f"""
SELECT topic, partition_no, count(*) AS received, min(offset_no) AS first_offset,
       max(offset_no) + 1 AS next_offset,
       coalesce(sum(step - 1) FILTER (step > 1), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (step > 1) AS gaps, {utc("max(arrival_time)")} AS last_arrival
FROM (
    SELECT *, offset_no - lag(offset_no) OVER log AS step
    FROM messages WINDOW log AS (PARTITION BY topic, partition_no ORDER BY offset_no)
) GROUP BY topic, partition_no
"""

RUNNING_FEATURE_STATS = f"""
SELECT DISTINCT ON (batch_end, feature) batch_end, feature, count(*) OVER so_far AS n,
       avg(x) OVER so_far AS mean, coalesce(var_samp(x) OVER so_far, 0) AS variance
FROM {TRADE_COORDINATES} WINDOW so_far AS (PARTITION BY feature ORDER BY batch_end)
"""

STREAM_LAST_TRADE = f"""
SELECT *, count(*) OVER (PARTITION BY exchange, symbol) AS legs FROM (
    SELECT {text_field("exchange")} AS exchange, {text_field("symbol")} AS symbol, message_id,
           {TRADE_TIME} AS trade_time, {number_field("price")} AS price
    FROM {TRADE_OBJECTS}
) WHERE COLUMNS(*) IS NOT NULL
QUALIFY 1 = rank() OVER (PARTITION BY exchange, symbol ORDER BY trade_time DESC, message_id DESC)
"""

STREAM_TRADE_TIME_WINDOWS = f"""
SELECT date_trunc('minute', trade_time) AS window_start, exchange, count(*) AS legs,
       coalesce(sum(volume), 0)::BIGINT AS volume,
       count(*) FILTER (epoch_us(arrival_time) - epoch_us(trade_time) > 60000000) AS late_legs
FROM (
    SELECT arrival_time, {text_field("exchange")} AS exchange, {TRADE_TIME} AS trade_time,
           {integer_field("volume")} AS volume
    FROM {TRADE_OBJECTS}
) WHERE exchange IS NOT NULL AND trade_time IS NOT NULL GROUP BY ALL
"""

UPSERT_DAILY_TOTALS = f"""
SELECT trade_date, exchange, symbol, count(*) AS legs, sum(volume)::BIGINT AS volume,
       if(count(DISTINCT source) = 2, 'both', min(source)) AS origin
FROM (
    SELECT trade_date, exchange, symbol, volume, 'archive' AS source FROM trade_legs
    UNION ALL
    SELECT {TRADE_DATE}, {text_field("exchange")}, {text_field("symbol")},
           {integer_field("volume")}, 'stream'
    FROM {TRADE_OBJECTS}
) WHERE COLUMNS(*) IS NOT NULL GROUP BY trade_date, exchange, symbol
"""

LIVE_BATCH_COUNTS = BATCH_COUNTS

_JSON_FIELDS = f"""(
    SELECT message_id, arrival_time, e.key AS field,
           if(e.type = 'UBIGINT' AND try_cast(e.value AS BIGINT) IS NULL, 'DOUBLE', e.type) AS kind
    FROM {TRADE_OBJECTS}, json_each(doc) e WHERE e.type <> 'NULL'
)"""

ARCHIVE_EVOLVING_FIELDS = f"""
SELECT message_id, len(coalesce(names, [])) AS filled,
       [n FOR n IN coalesce(names, []) IF n NOT IN {tuple(WIRE_FIELDS)}] AS new_fields,
       {number_field("volume")} AS volume_number, {text_field("volume")} AS volume_text,
       {number_field("desk")} AS desk_number, {text_field("desk")} AS desk_text,
       CASE WHEN {field_type("amended")} = 'BOOLEAN'
            THEN {field("amended")} = 'true' END AS amended,
       CASE WHEN {field_type("tags")} = 'ARRAY' AND {field_type("tags[*]")} <@ ['VARCHAR']
            THEN {field("tags[*]")} END AS tags,
       {number_field("origin.price")} AS origin_price, {text_field("note")} AS note
FROM {TRADE_OBJECTS} LEFT JOIN (
    SELECT message_id, list(field ORDER BY field) AS names FROM {_JSON_FIELDS} GROUP BY message_id
) USING (message_id)
"""

TYPE_WHOLE_MESSAGES = ARCHIVE_TRADES

TRACK_FIELD_CHANGES = f"""
SELECT field, CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'struct'
                        WHEN 'UBIGINT' THEN 'bigint' ELSE lower(kind) END AS kind,
       count(*) AS messages, {utc("min(arrival_time)")} AS first_seen,
       {utc("max(arrival_time)")} AS last_seen
FROM {_JSON_FIELDS} GROUP BY 1, 2
"""

CLOSE_TOKEN_WINDOWS = rf"""
WITH feed AS (
    SELECT value, {utc("arrival_time")} AS arrival, trim(split_part(value, ',', 2), ' ') AS sent
    FROM messages WHERE topic = 'flat_trades'
), placed AS (
    SELECT value, arrival, time_bucket(INTERVAL 10 SECOND, try_cast(sent AS TIMESTAMP))
           - to_seconds(unnest(range(0, 60, 10))) AS window_start
    FROM feed
    WHERE regexp_full_match(sent, '\d\d\d\d-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d\d\dZ')
), closed AS (
    SELECT window_start, arrival >= window_start + INTERVAL 120 SECOND AS late,
           unnest(string_split(rtrim(value, ','), ',')) AS token
    FROM placed WHERE window_start + INTERVAL 120 SECOND <= (SELECT max(arrival) FROM feed)
)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, token,
       count(*) FILTER (NOT late) AS occurrences, count(*) FILTER (late) AS late_occurrences
FROM closed GROUP BY window_start, token
"""
