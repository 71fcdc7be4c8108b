"""DuckDB reference queries used to test the scoring jobs."""

from panelcast.plans.inputs_sql import WITH_SERIES

# Defines `pairs` (latest forecasts with their errors) and `paths` (forecasts with all four steps).
WITH_FORECASTS = f"""{WITH_SERIES},
issued AS (
    SELECT county_id, team, origin_week, step, predicted
    FROM issued_forecasts
    WINDOW reissues AS (PARTITION BY county_id, team, origin_week, step ORDER BY forecast_id DESC)
    QUALIFY row_number() OVER reissues = 1 AND isfinite(predicted)
),
pairs AS (
    SELECT issued.*, predicted - y AS miss
    FROM issued JOIN panel USING (county_id)
    WHERE week_start - date_trunc('week', origin_week)::DATE = 7 * step::BIGINT
),
paths AS (
    SELECT territory_id, team, origin_week, county_id, coalesce(diff_order = 2, false) AS twice,
        list(predicted ORDER BY step) AS path
    FROM issued JOIN counties USING (county_id)
    WHERE step BETWEEN 1 AND 4
    GROUP BY ALL
    HAVING count(*) = 4
)
"""


def _top_counties_sql(order_by: str) -> str:
    return f"""
    SELECT territory_id, team, origin_week, (row_number() OVER outlook)::INT AS place, county_id,
        path[1] AS forecast_1, path[2] AS forecast_2, path[3] AS forecast_3, path[4] AS forecast_4
    FROM paths
    WINDOW outlook AS (PARTITION BY territory_id, team, origin_week ORDER BY {order_by}, county_id)
    QUALIFY place <= 3
    """


SCORE_FORECASTS = f"""{WITH_FORECASTS}
SELECT county_id, team, count(*) AS n_pairs, avg(abs(miss)) AS mae, avg(miss * miss) AS mse,
    sqrt(mse) AS rmse
FROM pairs
GROUP BY county_id, team
"""

BEST_TEAM = f"""{WITH_FORECASTS},
common AS (
    SELECT *, (count(DISTINCT team) OVER (PARTITION BY county_id))::INT AS n_teams
    FROM pairs
    QUALIFY count(*) OVER (PARTITION BY county_id, origin_week, step) = n_teams
)
SELECT county_id, team, sqrt(avg(miss * miss)) AS rmse, n_teams, count(*)::INT AS n_common
FROM common
GROUP BY county_id, team, n_teams
QUALIFY row_number() OVER (PARTITION BY county_id ORDER BY round(rmse, 6), team) = 1
"""

TOP_BY_SECOND_WEEK = WITH_FORECASTS + _top_counties_sql("path[2] DESC, twice")

TOP_BY_VECTOR = WITH_FORECASTS + _top_counties_sql("path DESC")

TOP_THREE_HITS = f"""{WITH_FORECASTS},
named AS ({_top_counties_sql("path[2] DESC, twice")}),
outcomes AS (
    SELECT county_id, week_start,
        rank() OVER (PARTITION BY territory_id, week_start ORDER BY y DESC) <= 3 AS hit
    FROM panel JOIN counties USING (county_id)
)
SELECT team, origin_week, count(DISTINCT territory_id) AS n_territories, count(*) AS n_named,
    count(*) FILTER (hit) AS n_hits, n_hits / n_named AS hit_rate
FROM named JOIN outcomes USING (county_id)
WHERE week_start = date_trunc('week', origin_week)::DATE + 14
GROUP BY team, origin_week
"""
