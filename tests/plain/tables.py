"""Load the input tables as Python rows and derive weekly series from them."""

import csv
import io
import math
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import cache, cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

WEEK = timedelta(weeks=1)
# Exclude the four separator control characters that Python treats as whitespace but Unicode does not.
WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


def monday(day):
    day = day.date() if isinstance(day, datetime) else day
    return day - timedelta(day.weekday())


def week_range(first, last):
    return [first + i * WEEK for i in range((last - first) // WEEK + 1)]


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def latest(rows, key, version_column):
    return {
        key(row): row
        for row in sorted(rows, key=lambda row: getattr(row, version_column))
    }


def finite(value):
    return value is not None and math.isfinite(value)


def cleaned(cell):
    return (
        None
        if cell is None
        else cell.strip(WHITESPACE).replace(",", "").replace("..", "")
    )


def stripped(cell):
    return None if cell is None else cell.strip(WHITESPACE)


def number(text):
    if text is None or not re.fullmatch(
        r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
    ):
        return None
    return float(text) if finite(float(text)) else None


def label_date(label):
    match = re.fullmatch(r"(\d\d?)-(\d\d?)-(\d{4})", stripped(label) or "", re.ASCII)
    try:
        return match and date(*map(int, reversed(match.groups())))
    except ValueError:
        return None


class Sheet:
    def __init__(self, row):
        self.sheet_id = row.sheet_id
        self.territory_id = row.territory_id
        self.kind = row.kind
        text = io.StringIO((row.content or b"").decode("latin-1"), newline="")
        header, *self.lines = [line for line in csv.reader(text) if line] or [[""]]
        self.names = header[1:]
        self.dates = [label_date(line[0]) for line in self.lines]

    def cells(self, preprocess=cleaned):
        """Map ``(column_no, t)`` to the cell's numeric value, or None if missing or invalid."""
        return {
            (column, t): (
                number(preprocess(line[column])) if column < len(line) else None
            )
            for column in range(1, len(self.names) + 1)
            for t, line in enumerate(self.lines)
        }


@cache
class InputTables:
    """Cached access to the Parquet tables in one input folder."""

    def __init__(self, folder):
        self.folder = folder
        self.rows = cache(self._rows)

    def _rows(self, table_name):
        rows = pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()
        return [SimpleNamespace(**row) for row in rows]

    def distinct(self, table_name, id_column):
        return list(
            {getattr(row, id_column): row for row in self.rows(table_name)}.values()
        )

    @cached_property
    def counties(self):
        return {row.county_id: row for row in self.rows("counties")}

    def order(self, county_id):
        return (
            2
            if county_id in self.counties and self.counties[county_id].diff_order == 2
            else 1
        )

    @cached_property
    def series(self):
        return self.series_of(self.rows("weekly_counts"))

    def series_of(self, reports):
        result = {}
        for county_id, rows in group_by_key(reports, lambda row: row.county_id).items():
            latest_by_week = latest(
                rows, lambda row: monday(row.week_date), "report_id"
            )
            weeks = week_range(min(latest_by_week), max(latest_by_week))
            latest_reports = [latest_by_week.get(week) for week in weeks]
            result[county_id] = SimpleNamespace(
                weeks=weeks,
                winners=latest_reports,
                reports=rows,
                y=tuple(row and row.cases or 0 for row in latest_reports),
                deaths=tuple(row and row.deaths or 0 for row in latest_reports),
                d=self.order(county_id),
            )
        return result

    @cached_property
    def sheets(self):
        return [Sheet(row) for row in self.distinct("count_sheets", "sheet_id")]

    def newest_sheets(self, kind):
        matching_sheets = [sheet for sheet in self.sheets if sheet.kind == kind]
        latest_sheets = latest(
            matching_sheets, lambda sheet: sheet.territory_id, "sheet_id"
        ).values()
        return [
            sheet
            for sheet in latest_sheets
            if kind != "cases_dated" or all(sheet.dates)
        ]

    def sheet_series(self, kind):
        county_lookup = group_by_key(
            self.rows("counties"), lambda row: (row.territory_id, row.county_name)
        )
        for sheet in self.newest_sheets(kind):
            cells = sheet.cells(cleaned if kind == "cases" else stripped)
            for column, name in enumerate(sheet.names if sheet.lines else [], start=1):
                matched_counties = county_lookup.get((sheet.territory_id, name), [])
                yield SimpleNamespace(
                    key=(sheet.territory_id, column),
                    name=name,
                    y=tuple(cells[column, t] or 0.0 for t in range(len(sheet.lines))),
                    d=2 if any(row.diff_order == 2 for row in matched_counties) else 1,
                    tune_lags=any(row.tune_lags for row in matched_counties),
                    tune_order=any(row.tune_order for row in matched_counties),
                )

    @cached_property
    def settings(self):
        return latest(
            self.rows("county_settings"), lambda row: row.county_id, "setting_id"
        )

    @cached_property
    def standing_forecasts(self):
        def forecast_key(row):
            return row.county_id, row.team, row.origin_week, row.step

        latest_forecasts = latest(
            self.rows("issued_forecasts"), forecast_key, "forecast_id"
        ).values()
        return [row for row in latest_forecasts if finite(row.predicted)]

    def count_after(self, county_id, origin, steps):
        series = self.series.get(county_id)
        t = series and (monday(origin) - series.weeks[0]) // WEEK + steps
        return series.y[t] if series and 0 <= t < len(series.y) else None

    @cached_property
    def pairs(self):
        return [
            SimpleNamespace(**vars(row), error=row.predicted - actual)
            for row in self.standing_forecasts
            if (actual := self.count_after(row.county_id, row.origin_week, row.step))
            is not None
        ]
