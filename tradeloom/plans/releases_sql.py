"""DuckDB SQL equivalents of the release plans."""

from tradeloom.plans.common_sql import SYMBOL_COLUMNS
from tradeloom.plans.crawl_sql import BUILD_BANK_DIRECTORY
from tradeloom.plans.executions_sql import ENRICH_EXECUTIONS, UNMATCHED_EXECUTIONS
from tradeloom.plans.reference_sql import DELIVERED_RECORDS, UPSERT_SYMBOLS
from tradeloom.plans.symbols_sql import (
    CLEAN_SYMBOL_LIST,
    LOAD_FIRST_QUOTES,
    REFRESH_SYMBOL_QUOTES,
)

_INITIAL_QUOTES = f"""
WITH symbol_lines AS (
    FROM main.symbol_lines UNION ALL SELECT line_id, 'candidates', csv_line FROM cleaned
) {LOAD_FIRST_QUOTES}
"""

SOURCES_TO_REFERENCE_TABLES = f"""
WITH cleaned AS MATERIALIZED ({CLEAN_SYMBOL_LIST}), quoted AS MATERIALIZED ({_INITIAL_QUOTES})
SELECT 'banks' AS dataset, [nullif(x, '') FOR x IN [name, country, city, branch, swift]] AS fields
FROM ({BUILD_BANK_DIRECTORY})
UNION ALL
SELECT 'symbols', [nullif(x, '') FOR x IN [{", ".join(SYMBOL_COLUMNS)}]]
FROM (WITH symbols AS (FROM main.symbols UNION ALL FROM quoted) {REFRESH_SYMBOL_QUOTES})
UNION ALL
SELECT dataset, fields FROM {DELIVERED_RECORDS}
WHERE dataset IN ('ccps', 'exchanges') AND fields IS NOT NULL
"""

_PUBLISHED_EXECUTIONS = f"""
SELECT execution_id, 2::BIGINT AS legs,
       if(side = 'B', party_country, counterparty_country) AS buyer_country,
       if(side = 'S', party_country, counterparty_country) AS seller_country, currency, category
FROM ({ENRICH_EXECUTIONS})
"""

RELEASE_HELD_EXECUTIONS = f"""
WITH at_once AS MATERIALIZED ({_PUBLISHED_EXECUTIONS}), merged AS MATERIALIZED ({UPSERT_SYMBOLS})
SELECT execution_id, 'published' AS status, * EXCLUDE (execution_id) FROM at_once
UNION ALL BY NAME (
    WITH banks AS (
        SELECT -line_id AS bank_id, fields[2] AS country, fields[5] AS swift
        FROM {DELIVERED_RECORDS} WHERE dataset = 'banks'
    ), symbols AS (
        SELECT 0 AS symbol_id, * FROM merged
    ), executions AS (
        FROM main.executions ANTI JOIN at_once USING (execution_id)
    )
    SELECT *, 'released' AS status FROM ({_PUBLISHED_EXECUTIONS})
    UNION ALL BY NAME
    SELECT execution_id, 'held' AS status, 0 AS legs, [r FOR r IN reasons IF r <> 'ccp'] AS reasons
    FROM ({UNMATCHED_EXECUTIONS}) WHERE blocked
)
"""

AUDIT_AND_RELEASE_DELIVERY = f"""
WITH lines AS MATERIALIZED {DELIVERED_RECORDS}, sides (dataset, is_new, place, fields) AS (
    SELECT dataset, true, if(dataset IN ('banks', 'symbols'), line_id, 0), fields FROM lines
    UNION ALL SELECT 'banks', false, bank_id, [name, country, city, branch, swift] FROM banks
    UNION ALL SELECT 'symbols', false, symbol_id, [{", ".join(SYMBOL_COLUMNS)}] FROM symbols
    UNION ALL SELECT 'ccps', false, 0, [bic_code, full_name, country_code, authority] FROM ccps
    UNION ALL
    SELECT 'exchanges', false, 0, [country, exchange, suffix, open_hour, close_hour, utc_offset]
    FROM exchanges
), taken AS (
    SELECT dataset, is_new, [coalesce(x, '') FOR x IN fields] AS f,
           CASE dataset WHEN 'banks' THEN [f[5]] WHEN 'symbols' THEN [f[3], f[1]]
                        WHEN 'exchanges' THEN [f[2]] ELSE [f[1]] END AS key
    FROM sides WHERE fields IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY dataset, is_new, key ORDER BY place, f)
), compared AS (
    SELECT dataset, max(f) FILTER (NOT is_new) AS before, max(f) FILTER (is_new) AS after
    FROM taken WHERE NOT list_contains(key, '') GROUP BY dataset, key
), counted AS (
    SELECT dataset, count(fields) AS sound, count(line) - count(fields) AS corrupt,
           count(after) FILTER (before IS NULL) AS added,
           count(before) FILTER (after IS NULL) AS removed,
           count(*) FILTER (before <> after) AS changed,
           count(*) FILTER (before = after) AS unchanged,
           100 * removed <= 25 * count(before)
           AND 100 * corrupt <= 15 * count(line) AS within_limits
    FROM (FROM compared UNION ALL BY NAME FROM lines) GROUP BY dataset
)
SELECT *, bool_and(within_limits) OVER () AND sum(added + removed + changed) OVER () > 0 AS released
FROM counted
"""
