"""DuckDB reference queries used to test the cell cleaning jobs."""

_NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_PADDING_PATTERN = r"'^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$'"

# Defines the `entries` CTE: deduplicated entries with their cleaned cell and parsed label.
WITH_ENTRIES = f"""
WITH texts AS (
    SELECT DISTINCT entry_id, county_id, measure,
        regexp_replace(week_label, {_PADDING_PATTERN}, '', 'g') AS label,
        regexp_replace(cell, {_PADDING_PATTERN}, '', 'g') AS stripped,
        replace(replace(stripped, ',', ''), '..', '') AS cleaned
    FROM cell_entries
),
entries AS (
    SELECT *,
        CASE
            WHEN coalesce(stripped, '') = '' THEN 'blank'
            WHEN cleaned = '' THEN 'withheld'
            WHEN regexp_full_match(cleaned, {_NUMBER_PATTERN}) AND isfinite(try_cast(cleaned AS DOUBLE))
                THEN 'number'
            ELSE 'junk'
        END AS outcome,
        if(outcome = 'number', try_cast(cleaned AS DOUBLE), 0) AS y,
        outcome = 'number' AND NOT regexp_full_match(stripped, {_NUMBER_PATTERN}) AS rescued,
        CASE WHEN regexp_full_match(label, '[0-9][0-9]?-[0-9][0-9]?-[0-9]{{4}}')
                AND label NOT LIKE '%0000'
            THEN try_strptime(label, '%d-%m-%Y')::DATE
        END AS label_date,
        date_trunc('week', label_date)::DATE AS week_start
    FROM texts
)
"""

CLEAN_CELLS = f"{WITH_ENTRIES} SELECT entry_id, cleaned, outcome, y FROM entries"

CELL_QUALITY = f"""{WITH_ENTRIES}
SELECT county_id, measure, count(*) AS n_entries,
    count(*) FILTER (outcome = 'number') AS n_number,
    count(*) FILTER (outcome = 'blank') AS n_blank,
    count(*) FILTER (outcome = 'withheld') AS n_withheld,
    count(*) FILTER (outcome = 'junk') AS n_junk,
    count(*) FILTER (rescued) AS n_rescued,
    sum(y) AS total,
    coalesce(sum(y) FILTER (rescued), 0) AS total_rescued
FROM entries
GROUP BY county_id, measure
"""

PARSE_WEEK_LABELS = f"""{WITH_ENTRIES}
SELECT entry_id, label_date IS NOT NULL AS is_valid, label_date, week_start FROM entries
"""
