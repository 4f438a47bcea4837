"""DuckDB SQL equivalents of the symbol plans."""

from tradeloom.plans.common_sql import field, valid_json


def _quote_field(name: str) -> str:
    return f"nullif({field(f'query.results.quote.{name}')}, '')"


_MARKET_COLUMNS = """q.price AS last_price, q.year_low, q.year_high, q.market_capitalisation,
    q.average_daily_volume"""

_LINES = r"""(
    SELECT *, EXISTS (FROM symbols WHERE symbol = f[1]) AS present,
           list_bool_and(list_transform(f, lambda x:
               regexp_full_match(x, '[A-Za-z\pZ\x09-\x0D\x85&.()-]+'))) AS clean,
           CASE WHEN len(f) = 12 AND f[2] <> '' AND f[3] <> ''
                THEN if(f[4] = '', 'equity', f[4]) END AS work_list
    FROM (
        SELECT *, string_split(line, if(list_name = 'raw', chr(9), ',')) AS f FROM symbol_lines
    )
)"""

PARSE_QUOTES = f"""
SELECT seq, request_key AS symbol, {_quote_field("Currency")} AS currency,
       coalesce({_quote_field("FiftydayMovingAverage")}, {_quote_field("LastTradePriceOnly")}) AS price,
       {_quote_field("YearLow")} AS year_low, {_quote_field("YearHigh")} AS year_high,
       {_quote_field("MarketCapitalization")} AS market_capitalisation,
       {_quote_field("AverageDailyVolume")} AS average_daily_volume,
       seq = max(seq) OVER (PARTITION BY request_key) AS newest
FROM (SELECT *, {valid_json("body")} AS doc FROM quote_responses)
WHERE json_type(doc, '$.query.results.quote') = 'OBJECT'
"""

CLEAN_SYMBOL_LIST = f"""
SELECT line_id, array_to_string(f, ',') AS csv_line FROM {_LINES} WHERE list_name = 'raw' AND clean
"""

QUOTE_WORK_LIST = f"""
SELECT work_list, (rank() OVER (PARTITION BY work_list ORDER BY line_id))::INT AS position,
       line_id, f[1] AS symbol
FROM {_LINES}
WHERE list_name = 'candidates' AND work_list IN ('currency', 'equity') AND NOT present
QUALIFY position <= if(work_list = 'currency', 8000, 2000)
"""

SYMBOL_LOAD_AUDIT = f"""
SELECT load_name, count(line_id) AS lines_read, count(*) FILTER (taken) AS accepted,
       count(*) FILTER (taken AND present) AS already_present,
       count(*) FILTER (taken AND NOT present) AS pending
FROM (
    SELECT *, if(load_name = 'clean', clean, work_list = load_name) AS taken
    FROM (VALUES ('clean', 'raw'), ('currency', 'candidates'), ('equity', 'candidates'))
         loads (load_name, list_name)
    LEFT JOIN {_LINES} USING (list_name)
) GROUP BY load_name
"""

LOAD_FIRST_QUOTES = f"""
SELECT line_id, nullif(f[1], '') AS symbol, f[2] AS name, f[3] AS exchange, 'Currency' AS type,
       nullif(f[5], '') AS category, q.currency, q.currency AS unit, {_MARKET_COLUMNS}
FROM {_LINES} JOIN ({PARSE_QUOTES}) q ON q.symbol = f[1]
WHERE list_name = 'candidates' AND work_list = 'currency' AND NOT present AND newest
"""

REFRESH_SYMBOL_QUOTES = f"""
SELECT symbol_id, symbol, name, exchange, upper(type[:1]) || lower(type[2:]) AS type, category,
       q.currency, unit, {_MARKET_COLUMNS}
FROM symbols JOIN ({PARSE_QUOTES}) q USING (symbol) WHERE newest
"""

ONBOARD_RAW_SYMBOLS = f"""
SELECT q.symbol, f[2] AS name, f[3] AS exchange,
       if(f[4] = 'currency', 'Currency', 'Equity') AS type, f[5] AS category, q.currency,
       if(f[4] = 'currency', q.currency, f[7]) AS unit, {_MARKET_COLUMNS}
FROM {_LINES} JOIN ({PARSE_QUOTES}) q ON q.symbol = f[1]
WHERE list_name = 'raw' AND clean AND work_list IN ('currency', 'equity') AND NOT present
  AND newest AND q.currency IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY f[1], f[3])
"""
