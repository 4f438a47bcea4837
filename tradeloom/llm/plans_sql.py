"""DuckDB reference queries for the exactly reproducible parts of the corpus plans' results."""

from string import ascii_lowercase, ascii_uppercase

_WORD = r"'[^\x20\x09-\x0D]+'"
_BARE_WORD = r"'[\p{L}\p{M}\p{N}]+'"


def _ascii_lower_sql(text_expr: str) -> str:
    return f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _shingles_sql(
    table: str, key: str, text_expr: str, pattern: str = _WORD, shortest: int = 5
) -> str:
    ngrams_sql = " || ".join(
        f"[array_to_string(w[i:i + {n - 1}], ' ') FOR i IN range(1, greatest(len(w) + 2 - {n}, 2))]"
        for n in range(shortest, 6)
    )
    return f"""(
        SELECT {key}, len(own) AS size, unnest(own) AS shingle FROM (
            SELECT {key}, list_distinct({ngrams_sql}) AS own
            FROM (SELECT {key}, regexp_extract_all({text_expr}, {pattern}) AS w FROM {table})
            WHERE len(w) > 0
        )
    )"""


BENCHMARK_CONTAMINATION = f"""
SELECT doc_id, item_id, count(*) / item.size AS containment, count(*) AS n_shared,
       item.size AS n_item_shingles
FROM {_shingles_sql("documents", "doc_id", "lower(text)", _BARE_WORD, shortest=1)}
JOIN {_shingles_sql("benchmark", "item_id", "lower(text)", _BARE_WORD)} item USING (shingle)
GROUP BY doc_id, item_id, item.size HAVING 100 * count(*) >= 75 * item.size
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE shingles AS {_shingles_sql("documents", "doc_id", _ascii_lower_sql("text"))}, links AS (
    SELECT a.doc_id AS here, b.doc_id AS there FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY here, there, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS here FROM documents
    UNION
    SELECT doc_id, there FROM reached JOIN links USING (here)
)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(here) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id) GROUP BY doc_id
"""

BASE_QUALITY_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, body, regexp_extract_all(body, {_WORD}) AS w,
           [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, {_WORD})] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 6)) AS place,
           unnest([array_to_string(w[i:i + 7], ' ') FOR i IN range(1, len(w) - 6)]) AS words
    FROM texts
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n FROM (
        SELECT doc_id, unnest(range(place, place + 8)) AS word
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1)
    ) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

URL_RULE_VERDICTS = f"""
WITH rules (site, prefix, ruling) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS (
    SELECT page_id, {_ascii_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, site || prefix AS rule, ruling
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY 1 = row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC)
"""

INFILLED_DOCUMENTS = r"""
WITH drawn AS (
    SELECT doc_id, body, regexp_extract_all(body, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           [('0x' || substr(sha256('7:' || doc_id), i, 8))::BIGINT FOR i IN [1, 9, 17, 25]] AS h
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parts AS (
    SELECT *, coalesce(array_to_string(lines[1:low], ''), '') AS head,
           coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(lines[high + 1:n], ''), '') AS tail
    FROM cut
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM parts
"""
