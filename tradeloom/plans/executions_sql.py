"""DuckDB SQL equivalents of the execution plans."""

from tradeloom.plans.common_sql import (
    FEATURE_NAMES,
    FEATURE_WEIGHTS,
    DEDUPLICATED_BANKS,
    DEDUPLICATED_SYMBOLS,
    bucket,
    numeric_id,
    utc,
    weight,
)
from tradeloom.plans.encoding_sql import ID_MAXIMA
from tradeloom.schemas import MAX_ID_FIELDS

_LEGS = f"""(
    SELECT legs.*, bank.country, other.country AS other_country,
           currency, type, category, unit FROM (
        SELECT *, 0 AS leg FROM executions WHERE side IN ('B', 'S')
        UNION
        SELECT * REPLACE (counterparty AS party, party AS counterparty,
                          if(side = 'B', 'S', 'B') AS side), 1
        FROM executions WHERE side IN ('B', 'S')
    ) legs
    JOIN {DEDUPLICATED_BANKS} bank ON bank.swift = party
    JOIN {DEDUPLICATED_BANKS} other ON other.swift = counterparty
    JOIN {DEDUPLICATED_SYMBOLS} USING (exchange, symbol)
)"""

PUBLISH_TRADE_LEGS = f"""
WITH maxima AS MATERIALIZED ({ID_MAXIMA})
SELECT execution_id, leg, strftime({utc("l.trade_time")}, '%Y-%m-%d') AS trade_date,
       strftime({utc("l.trade_time")}, '%Y-%m-%dT%H:%M:%S.%gZ') AS trade_time,
       party, counterparty, bic_code AS ccp, exchange, symbol, upper(l.currency) AS currency,
       side, type, category, if(isfinite(price), price, NULL) AS price, volume, unit, country,
       {", ".join(f"(SELECT {name} FROM maxima) AS {name}" for name in MAX_ID_FIELDS)},
       {weight("party[:4]")} AS party_weight, {weight("counterparty[:4]")} AS counterparty_weight,
       {weight("exchange")} AS exchange_weight, {weight("country")} AS country_weight,
       {weight("symbol")} AS symbol_weight, {weight(bucket("l.currency"))} AS currency_weight
FROM {_LEGS} l LEFT JOIN ccps ON bic_code = l.ccp
"""

STREAM_TRADE_LEGS = PUBLISH_TRADE_LEGS

ENRICH_EXECUTIONS = f"""
SELECT execution_id, {utc("trade_time")} AS trade_time, party, counterparty, bic_code AS ccp,
       exchange, symbol, side, price, volume, country AS party_country,
       other_country AS counterparty_country, upper(currency) AS currency, type, category, unit
FROM {_LEGS} l LEFT JOIN ccps ON bic_code = l.ccp WHERE leg = 0
"""

UNMATCHED_EXECUTIONS = f"""
SELECT *, reasons <> ['ccp'] AS blocked FROM (
    SELECT DISTINCT execution_id, list_filter([
        if(EXISTS (FROM {DEDUPLICATED_BANKS} WHERE swift = party), NULL, 'party'),
        if(EXISTS (FROM {DEDUPLICATED_BANKS} WHERE swift = counterparty), NULL, 'counterparty'),
        if(EXISTS (FROM {DEDUPLICATED_SYMBOLS} s WHERE s.exchange = e.exchange AND s.symbol = e.symbol),
           NULL, 'symbol'),
        if(side IN ('B', 'S'), NULL, 'side'),
        if(ccp IS NULL OR EXISTS (FROM ccps WHERE bic_code = ccp), NULL, 'ccp')
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM executions e
) WHERE len(reasons) > 0
"""

EXECUTION_FEATURE_STATS = f"""
SELECT trade_date::DATE AS trade_date, feature, count(*) AS n, avg(x) AS mean,
       var_samp(x) AS variance
FROM (
    SELECT trade_date, unnest({FEATURE_NAMES}) AS feature,
           unnest([{", ".join(FEATURE_WEIGHTS)}])::DOUBLE AS x
    FROM ({PUBLISH_TRADE_LEGS})
) GROUP BY 1, 2
"""

NORMALISE_IDS = f"""
SELECT *, party_id / nullif(max_bank, 0) AS party_scaled FROM (
    SELECT execution_id, leg, coalesce({numeric_id("party[:4]")}, 0) AS party_id,
           coalesce({numeric_id("counterparty[:4]")}, 0) AS counterparty_id,
           coalesce({numeric_id("currency")}, 0) AS currency_id,
           (SELECT max_bank FROM ({ID_MAXIMA})) AS max_bank
    FROM {_LEGS}
)
"""
