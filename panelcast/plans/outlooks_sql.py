"""DuckDB reference query used to test ``nation_orders_outlook``."""

NATION_ORDERS_OUTLOOK = """
WITH span AS (
    SELECT date_trunc('week', min(o_orderdate)::DATE + 6)::DATE AS first_week,
        (max(o_orderdate)::DATE + 1 - first_week) // 7 AS n_weeks
    FROM orders
),
placed AS (
    SELECT c_nationkey,
        (date_trunc('week', o_orderdate)::DATE - (SELECT first_week FROM span)) // 7 AS t
    FROM orders JOIN customer ON o_custkey = c_custkey
),
-- The differences after the first eight add up to the last week's count minus that of week 8.
drifts AS (
    SELECT n_nationkey, n_name,
        count(*) FILTER (t = (SELECT n_weeks - 1 FROM span)) AS last_level,
        count(*) FILTER (t = 8) AS early_level
    FROM nation LEFT JOIN placed ON n_nationkey = c_nationkey
    WHERE (SELECT n_weeks FROM span) >= 10
    GROUP BY n_nationkey, n_name
),
forecasts AS (
    SELECT n_nationkey, n_name, drift,
        round_even(round(last_level + 1 * drift, 6), 0)::BIGINT AS forecast_1,
        round_even(round(last_level + 2 * drift, 6), 0)::BIGINT AS forecast_2,
        round_even(round(last_level + 3 * drift, 6), 0)::BIGINT AS forecast_3,
        round_even(round(last_level + 4 * drift, 6), 0)::BIGINT AS forecast_4
    FROM (
        SELECT *, (last_level - early_level) / (SELECT n_weeks - 9 FROM span) AS drift FROM drifts
    )
)
SELECT (row_number() OVER (ORDER BY forecast_2 DESC, n_nationkey))::INT AS place,
    * EXCLUDE (n_nationkey)
FROM forecasts
QUALIFY place <= 3
"""
