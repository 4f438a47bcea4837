"""DuckDB SQL equivalents of the archive plans."""

from tradeloom.plans.archive import LEGS_BY_BANK_COUNTRY_AND_SUPERVISOR
from tradeloom.plans.common_sql import DEDUPLICATED_SYMBOLS, number, utc, weight
from tradeloom.schemas import WIRE_FIELDS

_DISTINCT_LEGS = "(SELECT DISTINCT * EXCLUDE (row_id, arrival_time) FROM trade_legs)"
_LEGS_WITH_TURNOVER = f"""(
    SELECT * REPLACE (upper(currency) AS currency), abs(price * volume) AS amount FROM {_DISTINCT_LEGS}
    WHERE currency IS NOT NULL AND volume IS NOT NULL AND isfinite(price)
)"""

ADHOC_ARCHIVE_SQL = LEGS_BY_BANK_COUNTRY_AND_SUPERVISOR

DEDUPE_ARCHIVE = f"""
SELECT first(row_id ORDER BY arrival_time, row_id) AS row_id,
       {utc("min(arrival_time)")} AS arrival_time, trade_date, count(*) AS copies,
       {utc("max(arrival_time)")} AS last_arrival
FROM trade_legs WHERE {" OR ".join(f"{name} IS NOT NULL" for name in WIRE_FIELDS)}
GROUP BY {", ".join(WIRE_FIELDS)}
"""

RECONCILE_LEGS = f"""
WITH trades AS (
    SELECT min(row_id) AS first_row_id, {utc("trade_time")} AS trade_time, exchange, symbol,
           list_sort(list(DISTINCT struct_pack(side, party, counterparty))) AS l
    FROM trade_legs WHERE COLUMNS('^(trade_time|exchange|symbol|price|volume)$') IS NOT NULL
    GROUP BY trade_legs.trade_time, exchange, symbol, price, volume
)
SELECT * EXCLUDE (l), len(l) AS legs,
       CASE WHEN len(l) = 1 THEN 'single'
            WHEN len(l) = 2 AND l[1].side = 'B' AND l[2].side = 'S' THEN
                if(l[1].party = l[2].counterparty AND l[2].party = l[1].counterparty,
                   'matched', 'party_mismatch')
            ELSE 'irregular' END AS status
FROM trades
"""

REPAIR_MISNAMED_LEGS = f"""
WITH legs AS (
    SELECT *, own = {weight("party[:4]")}::DOUBLE AND other = {weight("counterparty[:4]")}::DOUBLE
              AS sound
    FROM (
        SELECT row_id, trade_time, exchange, symbol, price, volume, side, party, counterparty,
               {number("party_weight")} AS own, {number("counterparty_weight")} AS other
        FROM trade_legs WHERE side IN ('B', 'S')
    ) WHERE COLUMNS(*) IS NOT NULL
)
SELECT leg.row_id, leg.party, leg.counterparty, twin.counterparty AS repaired_party,
       twin.party AS repaired_counterparty, twin.row_id AS twin_row_id
FROM legs leg LEFT JOIN legs twin
  ON twin.sound AND twin.side <> leg.side AND twin.own = leg.other AND twin.other = leg.own
 AND twin.trade_time = leg.trade_time AND twin.exchange = leg.exchange
 AND twin.symbol = leg.symbol AND twin.price = leg.price AND twin.volume = leg.volume
WHERE NOT leg.sound QUALIFY 1 = rank() OVER (PARTITION BY leg.row_id ORDER BY twin.row_id)
"""

NET_POSITIONS = f"""
SELECT *, (sum(bought - sold) OVER holding)::BIGINT AS net_position FROM (
    SELECT party, exchange, symbol, trade_date, sum(if(side = 'B', volume, 0))::BIGINT AS bought,
           sum(if(side = 'S', volume, 0))::BIGINT AS sold
    FROM {_DISTINCT_LEGS}
    WHERE side IN ('B', 'S') AND COLUMNS('^(party|exchange|symbol|trade_date|volume)$') IS NOT NULL
    GROUP BY ALL
) WINDOW holding AS (PARTITION BY party, exchange, symbol ORDER BY trade_date)
"""

DAILY_TURNOVER_BREAKDOWN = f"""
SELECT trade_date, currency, dimension, coalesce(member, '') AS member, count(*) AS legs,
       sum(volume)::BIGINT AS volume, sum(amount) AS turnover
FROM (
    SELECT *, unnest(['all', 'exchange', 'country', 'type', 'category']) AS dimension,
           unnest(['', exchange, country, type, category]) AS member
    FROM {_LEGS_WITH_TURNOVER} WHERE trade_date IS NOT NULL
) GROUP BY 1, 2, 3, 4
"""

CCP_CLEARED_TURNOVER = f"""
SELECT ccp, currency, full_name, authority, sum(n)::BIGINT AS legs, sum(amount) AS turnover,
       count(*) AS institutions,
       first(institution ORDER BY n DESC, institution) AS top_institution,
       max(n) / sum(n) AS top_share
FROM (
    SELECT coalesce(ccp, '') AS ccp, currency, party[:4] AS institution, count(*) AS n,
           sum(amount) AS amount
    FROM {_LEGS_WITH_TURNOVER} WHERE party IS NOT NULL GROUP BY 1, 2, 3
) LEFT JOIN ccps ON bic_code = ccp GROUP BY 1, 2, 3, 4
"""

OFF_HOURS_TRADES = rf"""
WITH hours AS (
    SELECT * FROM (
        SELECT exchange, suffix, {number("open_hour")} AS opens, {number("close_hour")} AS closes,
               {number("utc_offset")} AS shift
        FROM exchanges WHERE suffix <> ''
    ) WHERE COLUMNS(*) IS NOT NULL QUALIFY exchange = min(exchange) OVER (PARTITION BY suffix)
), timed AS (
    SELECT hours.*, epoch_us(trade_time) + (shift * 3600e6)::BIGINT AS micros,
           micros % 86400000000 / 3600e6 AS clock
    FROM trade_legs JOIN hours ON suffix = regexp_extract(symbol, '\.[^.]*$')
    WHERE trade_time IS NOT NULL
)
SELECT exchange, make_timestamp(micros)::DATE AS local_date, count(*) AS legs,
       count(*) FILTER (clock < opens) AS before_open,
       count(*) FILTER (clock >= opens AND clock < closes) AS in_hours,
       count(*) FILTER (clock >= opens AND clock >= closes) AS after_close
FROM timed GROUP BY ALL
"""

PRICES_OUTSIDE_YEAR_RANGE = f"""
SELECT row_id, exchange, symbol, price, low AS year_low, high AS year_high,
       if(price < low, 'below', 'above') AS breach
FROM trade_legs JOIN (
    SELECT exchange, symbol, {number("year_low")} AS low, {number("year_high")} AS high
    FROM {DEDUPLICATED_SYMBOLS}
) USING (exchange, symbol)
WHERE isfinite(price) AND low <= high AND price NOT BETWEEN low AND high
"""

DAILY_PRICE_BARS = f"""
SELECT *, avg(close_price) OVER (
    PARTITION BY exchange, symbol ORDER BY trade_day RANGE INTERVAL 49 DAYS PRECEDING
) AS fifty_day_average FROM (
    SELECT exchange, symbol, {utc("trade_time")}::DATE AS trade_day, count(*) AS trades,
           first(price ORDER BY trade_time, price) AS open_price, max(price) AS high_price,
           min(price) AS low_price, last(price ORDER BY trade_time, price) AS close_price,
           sum(t.volume)::BIGINT AS volume, sum(price * t.volume) / sum(t.volume) AS vwap
    FROM (
        SELECT DISTINCT * FROM (SELECT trade_time, exchange, symbol, price, volume FROM trade_legs)
        WHERE COLUMNS(*) IS NOT NULL AND isfinite(price) AND volume >= 1
    ) t GROUP BY 1, 2, 3
)
"""
