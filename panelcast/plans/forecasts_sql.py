"""DuckDB reference query used to test the mean baseline forecast."""

from panelcast.plans.inputs_sql import WITH_SERIES

FORECAST_MEAN = f"""{WITH_SERIES},
drifts AS (
    SELECT county_id, d, avg(z) AS drift, max(week_start) AS last_week,
        arg_max(y, t) AS last_level, arg_max(diff_1, t) AS last_change
    FROM differenced
    WHERE t >= d + 8
    GROUP BY county_id, d
),
levels AS (
    SELECT *,
        last_level + if(d = 1, step * drift, step * last_change + drift * step * (step + 1) / 2)
            AS level
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS step FROM drifts)
)
SELECT county_id, step, last_week + 7 * step AS week_start, d, drift,
    round_even(round(level, 6), 0)::BIGINT AS forecast
FROM levels
"""
