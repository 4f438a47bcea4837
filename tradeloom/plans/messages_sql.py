"""DuckDB SQL equivalents of the message plans."""

from tradeloom.plans.common_sql import (
    FEATURE_WEIGHTS,
    PARSED_MESSAGES,
    TRADE_COORDINATES,
    TRADE_DATE,
    TRADE_OBJECTS,
    TRADE_TIME,
    field,
    number,
)

BATCH_COUNTS = f"""
WITH trades AS (FROM {PARSED_MESSAGES} WHERE topic = 'trades'),
batches AS (
    SELECT unnest(generate_series(min(batch_end), max(batch_end), INTERVAL 5 SECOND)) AS batch_end
    FROM trades
)
SELECT batch_end, count(message_id) AS received,
       count(message_id) FILTER (coalesce(value, '') = '') AS empty,
       count(*) FILTER (value <> '' AND NOT trades.accepted) AS rejected,
       count(*) FILTER (trades.accepted) AS accepted
FROM batches LEFT JOIN trades USING (batch_end) GROUP BY batch_end
"""

REJECT_MESSAGES = f"""
SELECT message_id, topic,
       CASE WHEN coalesce(value, '') = '' THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN list_count([{", ".join(map(field, ("price", *FEATURE_WEIGHTS)))}]) < 5
            THEN 'missing_field'
            ELSE 'bad_weight' END AS reason,
       value
FROM {PARSED_MESSAGES} WHERE topic IN ('trades', 'ttrades') AND NOT accepted
"""

VALIDATE_TRADES = f"""
WITH fields AS (
    SELECT message_id, doc, unnest([
        'trade_date', 'trade_time', 'party', 'counterparty', 'ccp', 'exchange', 'symbol',
        'currency', 'side', 'type', 'category', 'price', 'volume', 'unit']) AS field
    FROM {TRADE_OBJECTS}
), checked AS (
    SELECT message_id, field, CASE
        WHEN kind = 'NULL' THEN if(field IN ('ccp', 'unit'), NULL, 'missing')
        WHEN field = 'trade_date' THEN if({TRADE_DATE} IS NULL, 'type', NULL)
        WHEN field = 'trade_time' THEN if({TRADE_TIME} IS NULL, 'type', NULL)
        WHEN field IN ('price', 'volume')
        THEN if(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), NULL, 'type')
        WHEN kind <> 'VARCHAR' THEN 'type'
        WHEN field = 'side' AND {field("side")} NOT IN ('B', 'S') THEN 'option' END AS problem
    FROM (SELECT *, coalesce(json_type(doc, '$.' || field), 'NULL') AS kind FROM fields)
)
SELECT * FROM checked WHERE problem IS NOT NULL
"""

INFER_MESSAGE_SCHEMA = f"""
WITH kinds AS (
    SELECT member.key AS field, CASE member.type
        WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'struct'
        WHEN 'UBIGINT'
        THEN if(try_cast(member.value::VARCHAR AS BIGINT) IS NULL, 'double', 'bigint')
        ELSE lower(member.type) END AS kind
    FROM (SELECT doc FROM {TRADE_OBJECTS}), json_each(doc) AS member
)
SELECT field,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(kind) AS filled
FROM kinds GROUP BY field
"""

BATCH_FEATURE_STATS = f"""
SELECT batch_end, feature, count(*) AS n, avg(x) AS mean, coalesce(var_samp(x), 0) AS variance,
       count(*) FILTER (x <> 0) AS nonzeros
FROM {TRADE_COORDINATES} GROUP BY batch_end, feature
"""

DELIMITED_FEATURES = f"""
SELECT * FROM (
    SELECT message_id, trim(f[4], ' ') AS label,
           list_transform([f[4], f[6], f[11]], lambda x: {number("x")}) AS features
    FROM (SELECT *, string_split(value, ',') AS f FROM messages WHERE topic = 'flat_trades')
) WHERE list_count(features) = 3
"""
