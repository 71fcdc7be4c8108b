"""DuckDB reference queries used to test the panel jobs."""

from panelcast.plans.inputs_sql import WITH_SERIES

WEEKLY_PANEL = f"{WITH_SERIES} SELECT * FROM panel"

SERIES_AUDIT = f"""{WITH_SERIES},
deliveries AS (
    SELECT county_id, date_trunc('week', week_date)::DATE AS week_start,
        count(*) AS n_rows, count(DISTINCT report_id) AS n_reports,
        arg_max(cases IS NULL, report_id) AS is_blank
    FROM weekly_counts
    GROUP BY ALL
)
SELECT county_id, min(week_start) AS first_week, max(week_start) AS last_week, n_weeks,
    sum(n_rows - n_reports)::BIGINT AS n_repeats,
    (count(*) FILTER (n_reports > 1))::INT AS revised_weeks,
    (count(*) FILTER (report_id IS NULL))::INT AS missing_weeks,
    (count(*) FILTER (is_blank))::INT AS blank_weeks,
    (count(*) FILTER (y < 0))::INT AS negative_weeks,
    min(y) = max(y) AS is_constant,
    CASE WHEN n_weeks < 9 + d THEN 'too_short' WHEN n_weeks < 21 + d THEN 'forecast_only'
        ELSE 'ready' END AS readiness
FROM differenced LEFT JOIN deliveries USING (county_id, week_start)
GROUP BY county_id, n_weeks, d
"""

# Defines `totals`: one row per county and week with at least one notice.
WITH_NOTICE_TOTALS = """
WITH placed AS (
    SELECT DISTINCT *, date_trunc('week', confirmed_at)::DATE AS week_start
    FROM case_notices
    WHERE county_id IS NOT NULL AND confirmed_at IS NOT NULL
),
totals AS (
    SELECT county_id, week_start, count(*) AS n_notices, coalesce(sum(cases), 0)::BIGINT AS y,
        coalesce(sum(cases) FILTER (received_at >= week_start + 7), 0)::BIGINT AS late_cases
    FROM placed
    GROUP BY county_id, week_start
)
"""

NOTICES_TO_PANEL = f"""{WITH_NOTICE_TOTALS},
spans AS (
    SELECT DISTINCT county_id, min(week_start) OVER () AS first_week,
        max(week_start) OVER () AS last_week
    FROM totals
),
calendar AS (
    SELECT county_id, first_week + 7 * t AS week_start, t
    FROM (SELECT *, unnest(range((last_week - first_week) // 7 + 1))::INT AS t FROM spans)
)
SELECT calendar.*, coalesce(n_notices, 0) AS n_notices, coalesce(y, 0) AS y
FROM calendar LEFT JOIN totals USING (county_id, week_start)
"""
