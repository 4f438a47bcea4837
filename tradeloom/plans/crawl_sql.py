"""DuckDB SQL equivalents of the crawl plans."""

from tradeloom.plans.common_sql import number, valid_json

_RESPONSES = f"(SELECT *, {valid_json('body')} AS doc FROM crawl_responses)"
_BANK_TABLE_RESPONSES = f"""(
    FROM {_RESPONSES} WHERE kind = 'banks' AND json_type(doc, '$.query.results.tr') = 'ARRAY'
)"""


def _cell_text(position: int) -> str:
    return f"""CASE WHEN json_type(cells[{position}]) IN ('OBJECT', 'ARRAY') THEN (
        SELECT coalesce(string_agg(json_extract_string(atom, '$'), '' ORDER BY id), '')
        FROM json_tree(cells[{position}]) WHERE key = 'content'
    ) ELSE json_extract_string(cells[{position}], '$') END"""


EXTRACT_LINKS = f"""
SELECT * FROM (
    SELECT seq, (ordinal - 1)::INT AS position, kind,
           if(kind = 'index', json_extract_string(link, '$.content'), request_key) AS country,
           json_extract_string(link, '$.href') AS path
    FROM (
        SELECT seq, kind, request_key, unnest(a) AS link, generate_subscripts(a, 1) AS ordinal
        FROM (SELECT *, json_extract(doc, '$.query.results.a[*]') AS a FROM {_RESPONSES})
        WHERE kind IN ('index', 'country')
    )
) WHERE country IS NOT NULL AND path IS NOT NULL
"""

MERGE_PAGE_LISTS = f"""
SELECT seq, position, country, path, if(kind = 'index', 'known', 'found') AS origin
FROM ({EXTRACT_LINKS})
QUALIFY kind = 'index' OR 1 = rank() OVER (PARTITION BY path ORDER BY kind DESC, seq, position)
"""

CRAWL_PAGE_DEPTHS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT l.kind, r.path AS source, l.path
    FROM ({EXTRACT_LINKS}) l JOIN crawl_responses r USING (seq)
), reached (path, depth) USING KEY (path) AS (
    SELECT DISTINCT path, 0 FROM links WHERE kind = 'index'
    UNION ALL
    SELECT DISTINCT links.path, depth + 1 FROM reached JOIN links ON source = reached.path
    WHERE kind = 'country' AND links.path NOT IN (SELECT path FROM recurring.reached)
)
SELECT path, depth, path IN (SELECT path FROM {_BANK_TABLE_RESPONSES}) AS fetched FROM reached
"""

BUILD_BANK_DIRECTORY = rf"""
WITH table_rows AS (
    SELECT path,
           json_extract(unnest(json_extract(doc, '$.query.results.tr[*]')), '$.td[*]') AS cells
    FROM (FROM {_BANK_TABLE_RESPONSES} QUALIFY seq = max(seq) OVER (PARTITION BY path))
), numbered AS (
    SELECT *, regexp_replace(json_extract_string(cells[1], '$'), '\.', '') AS counter
    FROM table_rows WHERE len(cells) >= 5 AND json_type(cells[1]) = 'VARCHAR'
)
SELECT {_cell_text(2)} AS name, country, {_cell_text(3)} AS city, {_cell_text(4)} AS branch, {_cell_text(5)} AS swift
FROM numbered JOIN ({MERGE_PAGE_LISTS}) USING (path)
WHERE regexp_full_match(counter, '[\s\pZ]*') OR {number("counter")} IS NOT NULL
"""
