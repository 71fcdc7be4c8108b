"""DuckDB reference query used to test the mean baseline backtest."""

from panelcast.plans.inputs_sql import WITH_SERIES

BACKTEST_MEAN = f"""{WITH_SERIES},
tested AS (
    SELECT county_id, week_start, d, z AS actual, avg(z) OVER earlier AS predicted
    FROM differenced
    WHERE t >= d + 8 AND n_weeks - d - 8 >= 13
    WINDOW earlier AS (
        PARTITION BY county_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY t >= n_weeks - 12
)
SELECT *,
    avg(abs(predicted - actual)) OVER county AS mae,
    sqrt(avg((predicted - actual) ^ 2) OVER county) AS rmse
FROM tested
WINDOW county AS (PARTITION BY county_id)
"""
