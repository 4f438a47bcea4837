"""DuckDB SQL equivalents of the scoring plans, using the baseline model."""

from tradeloom.plans.common_sql import CENTERS, FEATURE_WEIGHTS, number

_SQUARED_DISTANCE = " + ".join(
    f"(features[{i}] - c[{i}]) * (features[{i}] - c[{i}])" for i in range(1, 5)
)

_SCORED = f"""(
    SELECT *, (list_position(squares, list_min(squares)) - 1)::INT AS cluster,
           list_min(squares) AS square, sqrt(list_min(squares)) AS distance
    FROM (
        SELECT *, list_transform({CENTERS}, lambda c: {_SQUARED_DISTANCE}) AS squares
        FROM (SELECT *, [{", ".join(map(number, FEATURE_WEIGHTS))}] AS features FROM trade_legs)
        WHERE list_count(features) = 4
    )
)"""
_SCORED_WITH_DATE = f"(FROM {_SCORED} WHERE trade_date IS NOT NULL)"

ASSIGN_CLUSTERS = f"SELECT row_id, features, cluster, distance FROM {_SCORED}"

DAILY_CLUSTER_SIZES = f"""
WITH dated AS {_SCORED_WITH_DATE}
SELECT trade_date, cluster, count(row_id) AS size, coalesce(sum(square), 0) AS cost,
       avg(distance) AS mean_distance, sum(sum(square)) OVER (PARTITION BY trade_date) AS day_cost
FROM (SELECT DISTINCT trade_date, unnest(range(5))::INT AS cluster FROM dated)
LEFT JOIN dated USING (trade_date, cluster) GROUP BY trade_date, cluster
"""

CLUSTER_EXAMPLES = f"""
SELECT trade_date, cluster,
       (rank() OVER (PARTITION BY trade_date, cluster ORDER BY arrival_time, row_id))::INT
       AS position,
       row_id, features, count(*) OVER (PARTITION BY trade_date, cluster) AS size
FROM {_SCORED_WITH_DATE} QUALIFY position <= 20
"""

FARTHEST_TRADES = f"""
SELECT trade_date,
       (rank() OVER (PARTITION BY trade_date ORDER BY round(distance, 9) DESC, row_id))::INT
       AS position,
       row_id, party, symbol, cluster, distance
FROM {_SCORED_WITH_DATE} QUALIFY position <= 100
"""

DAILY_CENTER_DRIFT = f"""
SELECT *, list_distance(day_center, ({CENTERS})[cluster + 1]) AS from_model,
       lag(trade_date) OVER history AS previous_date,
       list_distance(day_center, lag(day_center) OVER history) AS from_previous
FROM (
    SELECT trade_date, cluster, count(*) AS size,
           [{", ".join(f"avg(features[{i}])" for i in range(1, 5))}] AS day_center
    FROM {_SCORED_WITH_DATE} GROUP BY trade_date, cluster
) WINDOW history AS (PARTITION BY cluster ORDER BY trade_date)
"""
