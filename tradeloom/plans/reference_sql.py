"""DuckDB SQL equivalents of the reference table plans."""

from tradeloom.plans.common_sql import SYMBOL_COLUMNS

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|)'

DELIVERED_RECORDS = f"""(
    SELECT * EXCLUDE (raw), CASE
        WHEN regexp_full_match(line || ',', '(?:{_CSV_FIELD_PATTERN},)+') AND len(raw) = width
        THEN list_transform(raw, lambda x:
            nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')) END AS fields
    FROM (SELECT *, regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1) AS raw FROM reference_lines)
    JOIN (VALUES ('banks', 5), ('ccps', 4), ('exchanges', 6), ('symbols', 12))
         widths (dataset, width) USING (dataset)
    WHERE line_no > 1 AND line <> ''
)"""

BUILD_REFERENCE_TABLES = f"""
SELECT dataset, fields, if(fields IS NULL, line, NULL) AS corrupt_line FROM {DELIVERED_RECORDS}
"""

UPSERT_SYMBOLS = f"""
WITH stored AS (
    SELECT f[1] AS code, f[3] AS place, arg_min(f, symbol_id) AS before FROM (
        SELECT symbol_id, [nullif(x, '') FOR x IN [{", ".join(SYMBOL_COLUMNS)}]] AS f FROM symbols
    ) GROUP BY ALL
), delivered AS (
    SELECT fields[1] AS code, fields[3] AS place, arg_max(fields, line_id) AS after
    FROM {DELIVERED_RECORDS} WHERE dataset = 'symbols' GROUP BY ALL
)
SELECT {", ".join(f"f[{i}] AS {name}" for i, name in enumerate(SYMBOL_COLUMNS, start=1))},
       CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL THEN 'kept'
            WHEN before IS DISTINCT FROM after THEN 'updated' ELSE 'unchanged' END AS action
FROM (SELECT *, coalesce(after, before) AS f FROM stored FULL JOIN delivered USING (code, place))
WHERE code IS NOT NULL AND place IS NOT NULL
"""

SYNC_BANK_DIRECTORY = f"""
WITH stored AS (
    SELECT nullif(swift, '') AS swift,
           arg_min([nullif(x, '') FOR x IN [name, country, city, branch]], bank_id) AS before
    FROM banks GROUP BY 1
), delivered AS (
    SELECT fields[5] AS swift, arg_max(fields[:4], line_id) AS after
    FROM {DELIVERED_RECORDS} WHERE dataset = 'banks' GROUP BY 1
)
SELECT swift,
       CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       f[1] AS name, f[2] AS country, f[3] AS city, f[4] AS branch
FROM (SELECT *, coalesce(after, before) AS f FROM stored FULL JOIN delivered USING (swift))
WHERE NOT contains(swift, '"') AND before IS DISTINCT FROM after
"""

SCREEN_REFERENCE_ROWS = """
SELECT 'banks' AS source, bank_id AS id,
       CASE WHEN coalesce(swift, '') = '' THEN 'no_swift'
            WHEN contains(swift, '"') THEN 'quote_in_swift'
            WHEN bank_id > min(bank_id) OVER (PARTITION BY swift) THEN 'shadowed'
            ELSE 'usable' END AS status
FROM banks
UNION ALL
SELECT 'symbols', symbol_id,
       CASE WHEN coalesce(currency, '') = '' THEN 'no_currency'
            WHEN exchange IS NULL OR symbol IS NULL THEN 'no_key'
            WHEN symbol_id > min(symbol_id) OVER (PARTITION BY exchange, symbol, currency <> '')
            THEN 'shadowed' ELSE 'usable' END
FROM symbols
"""

QUERY_BANKS_JSON = "SELECT name, country, city, branch, swift FROM banks"
