"""DuckDB SQL equivalents of the multi-stage pipeline plans."""

from tradeloom.plans.common_sql import (
    CENTERS,
    FEATURE_WEIGHTS,
    SYMBOL_COLUMNS,
    TRADE_OBJECTS,
    bucket,
    field,
    number,
    text_field,
    utc,
    weight,
)
from tradeloom.plans.executions_sql import PUBLISH_TRADE_LEGS
from tradeloom.plans.reference_sql import DELIVERED_RECORDS
from tradeloom.plans.streams_sql import ARCHIVE_TRADES

_FEATURE_DIFFS = [f"(features[{i}] - c[{i}])" for i in range(1, 5)]
_SQUARED_DISTANCES = (
    f"[{' + '.join(f'{diff} * {diff}' for diff in _FEATURE_DIFFS)} FOR c IN {CENTERS}]"
)
_NEAREST_CLUSTER = (
    "if(squares[1] IS NULL, NULL, list_position(squares, list_min(squares)) - 1)"
)

DELIVERY_TO_POSITIONS = f"""
WITH records AS MATERIALIZED {DELIVERED_RECORDS}, banks AS (
    SELECT line_id AS bank_id, fields[2] AS country, fields[5] AS swift
    FROM records WHERE dataset = 'banks'
), symbols AS (
    SELECT line_id AS symbol_id,
           {", ".join(f"fields[{i}] AS {name}" for i, name in enumerate(SYMBOL_COLUMNS, start=1))}
    FROM records WHERE dataset = 'symbols'
), ccps AS (
    SELECT DISTINCT fields[1] AS bic_code FROM records WHERE dataset = 'ccps'
), archived AS (
    SELECT DISTINCT * EXCLUDE (execution_id, leg),
           [{", ".join(FEATURE_WEIGHTS)}]::DOUBLE[] AS features
    FROM ({PUBLISH_TRADE_LEGS}) WHERE price IS NOT NULL AND volume IS NOT NULL
), days AS (
    SELECT party, exchange, symbol, trade_date::DATE AS trade_date, country, currency,
           count(*) AS legs, sum(if(side = 'B', volume, 0))::BIGINT AS bought,
           sum(if(side = 'S', volume, 0))::BIGINT AS sold, {_NEAREST_CLUSTER} AS cluster
    FROM (SELECT *, {_SQUARED_DISTANCES} AS squares FROM archived) GROUP BY ALL
)
SELECT * EXCLUDE (cluster), (sum(bought - sold) OVER holding)::BIGINT AS net_position, cluster
FROM days WINDOW holding AS (PARTITION BY party, exchange, symbol ORDER BY trade_date)
"""

REPLAY_REJECTED_MESSAGES = f"""
WITH weights AS (
    SELECT message_id, {field("price")} AS price, unnest([1, 2, 3, 4]) AS place,
           unnest({list(FEATURE_WEIGHTS)}) AS field, unnest(features) AS sent,
           unnest([{text_field("exchange")}, ({text_field("party")})[:4], {text_field("country")},
                   if({text_field("currency")} IS NULL, NULL,
                      {bucket(field("currency"))})]) AS label
    FROM {TRADE_OBJECTS} WHERE NOT accepted
)
SELECT message_id,
       CASE WHEN count(price) = 0 THEN 'no_price'
            WHEN bool_or(sent IS NULL AND label IS NULL) THEN 'no_name'
            ELSE 'replayed' END AS status,
       if(status = 'replayed', list(field ORDER BY place) FILTER (sent IS NULL), NULL) AS repaired,
       if(status = 'replayed', list(mended ORDER BY place), NULL) AS features
FROM (SELECT *, coalesce(sent, {weight("label")}::DOUBLE) AS mended FROM weights)
GROUP BY message_id
"""

CONSOLIDATE_ARCHIVE = f"""
WITH legs AS (
    SELECT 'archive' AS origin, row_id AS source_id, {utc("arrival_time")} AS arrival_time,
           trade_date, party, exchange, symbol, side, price, volume,
           [{", ".join(map(number, FEATURE_WEIGHTS))}] AS features
    FROM trade_legs
    UNION ALL
    SELECT 'stream', message_id, {utc("arrival_time")}, trade_date, party, exchange, symbol, side,
           price, volume, [{", ".join(FEATURE_WEIGHTS)}]
    FROM ({ARCHIVE_TRADES}) JOIN messages USING (message_id)
)
SELECT * EXCLUDE (features, squares), {_NEAREST_CLUSTER} AS cluster, sqrt(list_min(squares)) AS distance
FROM (SELECT *, {_SQUARED_DISTANCES} AS squares FROM legs)
"""
