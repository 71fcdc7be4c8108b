"""DuckDB reference query used to test ``panel_upsert``."""

from panelcast.plans.cells_sql import WITH_ENTRIES

PANEL_UPSERT = f"""{WITH_ENTRIES}
SELECT county_id, measure, week_start, max(entry_id) AS entry_id, arg_max(y, entry_id) AS y
FROM entries
WHERE week_start IS NOT NULL
GROUP BY county_id, measure, week_start
"""
