"""DuckDB SQL equivalents of the encoding plans."""

from tradeloom.plans.common_sql import (
    CENTERS,
    FEATURE_NAMES,
    PARSED_LINES,
    TRADABLE_SYMBOLS,
    VALID_BANKS,
    bucket,
    number,
    numeric_id,
    weight,
)
from tradeloom.schemas import FEATURES, WEIGHT_FIELDS


def _max_numeric_id(expr: str, relation: str) -> str:
    return f"(SELECT coalesce(max({numeric_id(expr)}), 0) FROM {relation})"


def _label(position: int, feature: str) -> str:
    entries = (
        f"dictionary WHERE feature = '{feature}' AND weight = features[{position}]"
    )
    return f"(SELECT min(label) FROM {entries}) AS {feature}_label"


WEIGHT_DICTIONARY = f"""
SELECT *, weight_text::DOUBLE AS weight FROM (
    SELECT feature, label, {weight("label")} AS weight_text FROM (
        SELECT 'party' AS feature, swift[:4] AS label FROM {VALID_BANKS}
        UNION SELECT 'country', coalesce(country, '') FROM {VALID_BANKS}
        UNION SELECT 'exchange', coalesce(exchange, '') FROM {TRADABLE_SYMBOLS}
        UNION SELECT 'symbol', coalesce(symbol, '') FROM {TRADABLE_SYMBOLS}
        UNION SELECT 'currency', {bucket("currency")} FROM {TRADABLE_SYMBOLS}
    )
)
"""

WEIGHT_COLLISIONS = f"""
SELECT feature, min(label) AS first_label, weight, count(*) AS label_count,
       list(label ORDER BY label) AS labels
FROM ({WEIGHT_DICTIONARY}) GROUP BY feature, weight HAVING count(*) > 1
"""

ID_MAXIMA = f"""
SELECT {_max_numeric_id("country", VALID_BANKS)} AS max_country,
       {_max_numeric_id("swift", VALID_BANKS)} AS max_branch,
       {_max_numeric_id("swift[:4]", VALID_BANKS)} AS max_bank,
       {_max_numeric_id("symbol", TRADABLE_SYMBOLS)} AS max_symbol,
       {_max_numeric_id("currency", TRADABLE_SYMBOLS)} AS max_currency,
       {_max_numeric_id("exchange", TRADABLE_SYMBOLS)} AS max_exchange
"""

LABELED_FEATURES = f"""
SELECT row_id, category AS label, [p, o, c] AS features,
       if(s IS NULL, NULL, [p, o, s, c]) AS features_with_symbol
FROM (
    SELECT row_id, category, {numeric_id("party[:4]")} AS p, {numeric_id("counterparty[:4]")} AS o,
           {numeric_id("symbol")} AS s, {numeric_id("currency")} AS c
    FROM trade_legs
) WHERE list_count([p, o, c]) = 3
"""

LABEL_VECTORS = f"""
WITH dictionary AS MATERIALIZED ({WEIGHT_DICTIONARY})
SELECT line_id, {", ".join(_label(i, feature) for i, feature in enumerate(FEATURES, start=1))}
FROM {PARSED_LINES} WHERE features IS NOT NULL
"""

LABEL_CENTERS = f"""
SELECT cluster, feature, coordinate, label, weight FROM (
    SELECT cluster, unnest({FEATURE_NAMES}) AS feature, unnest(center) AS coordinate
    FROM (SELECT unnest(range(5))::INT AS cluster, unnest({CENTERS}) AS center)
) LEFT JOIN ({WEIGHT_DICTIONARY}) USING (feature)
QUALIFY 1 = rank() OVER (PARTITION BY cluster, feature ORDER BY abs(weight - coordinate), label)
"""

CURRENCY_BUCKET_SHARES = f"""
SELECT *, (sum(legs) OVER (PARTITION BY bucket))::BIGINT AS bucket_legs,
       legs / sum(legs) OVER () AS share
FROM (
    SELECT upper(currency) AS currency, {bucket("currency")} AS bucket, count(*) AS legs
    FROM trade_legs WHERE currency IS NOT NULL GROUP BY 1, 2
)
"""


def _bank_weight(role: str) -> str:
    recomputed = weight(f"{role}[:4]")
    archived = f"l.{role}_weight"
    return f"""CASE WHEN {role} IS NULL THEN NULL WHEN {number(archived)} <> {recomputed}::DOUBLE THEN {archived}
        ELSE {recomputed} END AS {role}_weight"""


REENCODE_ARCHIVE = f"""
SELECT row_id, {_bank_weight("party")}, {_bank_weight("counterparty")},
       if(exchange IS NULL, NULL, {weight("exchange")}) AS exchange_weight,
       if(country IS NULL, NULL, {weight("country")}) AS country_weight,
       if(symbol IS NULL, NULL, {weight("symbol")}) AS symbol_weight,
       if(currency IS NULL, NULL, {weight(bucket("currency"))}) AS currency_weight
FROM trade_legs l
"""

AUDIT_WIRE_WEIGHTS = f"""
WITH weights AS (
    SELECT row_id, unnest({list(WEIGHT_FIELDS)}) AS field, unnest([{", ".join(WEIGHT_FIELDS)}]) AS sent,
           unnest([party[:4], counterparty[:4], exchange, country, symbol,
                   if(currency IS NULL, NULL, {bucket("currency")})]) AS source
    FROM trade_legs
)
SELECT * FROM (
    SELECT row_id, field, sent, {weight("source")} AS expected FROM weights WHERE source IS NOT NULL
) WHERE {number("sent")} IS DISTINCT FROM expected::DOUBLE
"""
