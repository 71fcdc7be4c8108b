"""DuckDB reference queries for the streaming jobs' final output, used by the tests."""

from panelcast.plans.cells_sql import WITH_ENTRIES
from panelcast.plans.panels_sql import WITH_NOTICE_TOTALS
from panelcast.plans.scoring_sql import WITH_FORECASTS

STREAM_CELL_UPSERT = f"""{WITH_ENTRIES}
SELECT county_id, measure, week_start, max(entry_id) AS entry_id, arg_max(y, entry_id) AS y,
    arg_min(y, entry_id) AS first_y, count(*) AS n_versions
FROM entries
WHERE week_start IS NOT NULL
GROUP BY county_id, measure, week_start
"""

STREAM_WEEKLY_NOTICES = f"{WITH_NOTICE_TOTALS} SELECT * FROM totals"

STREAM_FORECAST_ERRORS = f"""{WITH_FORECASTS}
SELECT team, origin_week, step, count(*) AS n_pairs, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse
FROM pairs
GROUP BY team, origin_week, step
"""
