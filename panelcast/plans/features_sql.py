"""DuckDB reference queries used to test the feature jobs."""

from panelcast.plans.inputs_sql import WITH_SERIES

DIFFERENCE_SERIES = f"""{WITH_SERIES}
SELECT county_id, week_start, y, diff_1, diff_2 FROM differenced
"""

LAG_EMBEDDING = f"""{WITH_SERIES}
SELECT county_id, week_start, d,
    list(z) OVER (PARTITION BY county_id ORDER BY t ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
        AS features,
    z AS label, t >= n_weeks - 12 AS is_test
FROM differenced
QUALIFY t >= d + 8
"""


def _diff_columns_sql(offsets: range) -> str:
    diff_cols = ("diff_1", "death_change")
    return ", ".join(
        f"lead({name}, {i}) OVER weeks" for i in offsets for name in diff_cols
    )


MULTIVARIATE_EMBEDDING = f"""{WITH_SERIES}
SELECT county_id, week_start,
    [{_diff_columns_sql(range(-8, 0))}] AS features,
    [{_diff_columns_sql(range(4))}] AS targets,
    list_count(features || targets) = 24 AS is_complete
FROM differenced
WINDOW weeks AS (PARTITION BY county_id ORDER BY t)
"""

WALK_FORWARD_FOLDS = f"""{WITH_SERIES},
tested AS (
    SELECT county_id, 'tail' AS scheme, week_start, t - d - 8 AS n_train, z AS actual
    FROM differenced
    WHERE n_weeks - d - 8 >= 13 AND t >= n_weeks - 12
    UNION ALL
    SELECT county_id, 'fraction', week_start, t, y
    FROM panel
    WHERE n_weeks >= 12 AND t >= floor(0.66 * n_weeks)
)
SELECT county_id, scheme,
    (row_number() OVER (PARTITION BY county_id, scheme ORDER BY week_start))::INT AS fold,
    week_start, week_start - 7 * n_train AS train_from, week_start - 7 AS train_to, n_train, actual
FROM tested
"""

FORECAST_INPUTS = f"""{WITH_SERIES}
SELECT county_id, d, max(week_start) AS last_week, arg_max(y, t) AS last_level,
    arg_max(diff_1, t) AS last_change, list(z ORDER BY t) AS features
FROM differenced
WHERE n_weeks - d >= 8 AND t >= n_weeks - 8
GROUP BY county_id, d
"""

UNDIFFERENCE_PATHS = f"""{WITH_SERIES},
steps AS (
    SELECT scenario_id, county_id, diff_order, week_start, y, diff_1,
        unnest(changes) AS change, generate_subscripts(changes, 1)::INT AS step
    FROM change_scenarios JOIN differenced USING (county_id)
    WHERE diff_order IN (1, 2) AND n_weeks >= diff_order AND t = n_weeks - 1
),
slopes AS (
    SELECT *, if(diff_order = 1, change, diff_1 + sum(change) OVER so_far) AS slope
    FROM steps
    WINDOW so_far AS (PARTITION BY scenario_id ORDER BY step)
    QUALIFY bool_and(coalesce(isfinite(change), false)) OVER so_far
)
SELECT scenario_id, step, county_id, week_start + 7 * step AS week_start,
    y + sum(slope) OVER (PARTITION BY scenario_id ORDER BY step) AS level,
    round_even(round(level, 6), 0)::BIGINT AS forecast
FROM slopes
"""
