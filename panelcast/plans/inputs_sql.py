"""DuckDB CTEs for the jobs' input series, shared by the other ``_sql`` modules."""

# Defines `panel`, with one row per county and week, and `differenced`, which adds `z`.
WITH_SERIES = """
WITH standing AS (
    SELECT county_id, date_trunc('week', week_date)::DATE AS week_start, report_id, cases, deaths
    FROM weekly_counts
    QUALIFY row_number() OVER (PARTITION BY county_id, week_start ORDER BY report_id DESC) = 1
),
spans AS (
    SELECT county_id, min(week_start) AS first_week,
        ((max(week_start) - first_week) // 7 + 1)::INT AS n_weeks
    FROM standing
    GROUP BY county_id
),
calendar AS (
    SELECT *, first_week + 7 * t AS week_start
    FROM (SELECT *, unnest(range(n_weeks))::INT AS t FROM spans)
),
panel AS (
    SELECT county_id, week_start, t, n_weeks,
        coalesce(cases, 0) AS y, coalesce(deaths, 0) AS deaths, report_id
    FROM calendar LEFT JOIN standing USING (county_id, week_start)
),
differenced AS (
    SELECT panel.*,
        if(diff_order = 2, 2, 1) AS d,
        y - lag(y) OVER weeks AS diff_1,
        y - 2 * lag(y) OVER weeks + lag(y, 2) OVER weeks AS diff_2,
        deaths - lag(deaths) OVER weeks AS death_change,
        if(d = 2, diff_2, diff_1) AS z
    FROM panel LEFT JOIN counties USING (county_id)
    WINDOW weeks AS (PARTITION BY county_id ORDER BY t)
)
"""
