"""Expected results of the jobs that read or write sheets and manually entered cells."""

import math
from itertools import pairwise

from tests.plain import models
from tests.plain.expectations import register_expectation, forecasts
from tests.plain.tables import (
    cleaned,
    group_by_key,
    label_date,
    monday,
    number,
    stripped,
    week_range,
)

SERIES_KEY_SCHEMA = "territory_id bigint, column_no int"
STUDY_SCHEMA = f"{SERIES_KEY_SCHEMA}, county_name string, d int, mae double, rmse double, {forecasts()}, place int"
CELL_SCHEMA = (
    "county_id bigint, measure string, week_start date, entry_id bigint, y double"
)


@register_expectation(
    f"{SERIES_KEY_SCHEMA}, t int, county_name string, week_label string, y double, filled boolean",
    3,
)
def sheet_ingest(tables):
    for sheet in tables.newest_sheets("cases"):
        for (column, t), y in sheet.cells().items():
            name = sheet.names[column - 1]
            label = stripped(sheet.lines[t][0])
            yield sheet.territory_id, column, t, name, label, y or 0, y is None


@register_expectation(
    f"{SERIES_KEY_SCHEMA}, t int, sheet_id bigint, county_name string, y double", 3
)
def stream_sheet_ingest(tables):
    return [
        (territory_id, *rest)
        for territory_id, kind, *rest in measures_ingest(tables)
        if kind == "cases"
    ]


@register_expectation(
    f"{SERIES_KEY_SCHEMA}, t int, county_name string, label_date date, week_start date, y double,"
    " filled boolean",
    3,
)
def dated_sheet_ingest(tables):
    for sheet in tables.newest_sheets("cases_dated"):
        for (column, t), y in sheet.cells(stripped).items():
            name = sheet.names[column - 1]
            day = sheet.dates[t]
            yield sheet.territory_id, column, t, name, day, monday(
                day
            ), y or 0, y is None


@register_expectation(
    "territory_id bigint, measure string, column_no int, t int, sheet_id bigint,"
    " county_name string, y double",
    4,
)
def measures_ingest(tables):
    for kind, preprocess in ("cases", cleaned), ("deaths", stripped):
        for sheet in tables.newest_sheets(kind):
            for (column, t), y in sheet.cells(preprocess).items():
                name = sheet.names[column - 1]
                yield sheet.territory_id, kind, column, t, sheet.sheet_id, name, y or 0


@register_expectation(
    "sheet_id bigint, territory_id bigint, kind string, is_newest boolean, n_counties int,"
    " n_lines int, ragged_lines int, bad_labels int, repeated_weeks int, backward_steps int,"
    " missing_weeks int, filled_cells bigint",
    1,
)
def sheet_validation(tables):
    for key, versions in group_by_key(
        tables.sheets, lambda s: (s.territory_id, s.kind)
    ).items():
        for sheet in versions:
            weeks = [monday(day) for day in sheet.dates if day]
            yield (
                sheet.sheet_id,
                *key,
                sheet.sheet_id == max(other.sheet_id for other in versions),
                len(sheet.names),
                len(sheet.lines),
                sum(len(line) != len(sheet.names) + 1 for line in sheet.lines),
                len(sheet.lines) - len(weeks),
                len(weeks) - len(set(weeks)),
                sum(current < previous for previous, current in pairwise(weeks)),
                (
                    len(set(week_range(min(weeks), max(weeks))) - set(weeks))
                    if weeks
                    else 0
                ),
                sum(y is None for y in sheet.cells().values()),
            )


@register_expectation(
    "sheet_id bigint, column_no int, t int, territory_id bigint, previous_sheet_id bigint,"
    " county_name string, old_y double, new_y double",
    3,
)
def sheet_revisions(tables):
    non_empty_sheets = [
        sheet for sheet in tables.sheets if sheet.kind == "cases" and sheet.lines
    ]
    for territory_id, versions in group_by_key(
        non_empty_sheets, lambda sheet: sheet.territory_id
    ).items():
        for old, new in pairwise(sorted(versions, key=lambda sheet: sheet.sheet_id)):
            old_cells, new_cells = old.cells(), new.cells()
            for column, t in old_cells.keys() & new_cells.keys():
                values = old_cells[column, t] or 0, new_cells[column, t] or 0
                if values[0] != values[1]:
                    name = new.names[column - 1]
                    yield new.sheet_id, column, t, territory_id, old.sheet_id, name, *values


@register_expectation("territory_id bigint, line_no int, line string", 2)
def sheet_export(tables):
    def quote_csv_field(name):
        return (
            '"' + name.replace('"', '""') + '"' if set(name) & set(',"\r\n') else name
        )

    matched_ids = sorted(tables.series.keys() & tables.counties.keys())
    for territory_id, ids in group_by_key(
        matched_ids, lambda i: tables.counties[i].territory_id
    ).items():
        yield territory_id, 0, ",".join(
            ["Week", *(quote_csv_field(tables.counties[i].county_name) for i in ids)]
        )
        columns = [dict(zip(tables.series[i].weeks, tables.series[i].y)) for i in ids]
        for line_no, week in enumerate(
            week_range(min(map(min, columns)), max(map(max, columns))), 1
        ):
            cells = [str(column.get(week, "")) for column in columns]
            yield territory_id, line_no, ",".join([f"{week:%d-%m-%Y}", *cells])


@register_expectation(
    "territory_id bigint, t int, n_vars int, features array<double>, targets array<double>",
    2,
)
def sheet_embedding(tables, lags=8, target_weeks=1, keep_incomplete=False):
    for sheet in tables.newest_sheets("cases"):
        cells = {position: y or 0.0 for position, y in sheet.cells().items()}
        columns = range(1, len(sheet.names) + 1)
        for t in range(len(sheet.lines) if columns else 0):
            features, targets = (
                [cells.get((column, line)) for line in lines for column in columns]
                for lines in (range(t - lags, t), range(t, t + target_weeks))
            )
            if keep_incomplete or None not in features + targets:
                yield sheet.territory_id, t, len(columns), features, targets


def append_rank(rows, sort_key):
    """Append each row's 1-based rank within its territory."""
    for group in group_by_key(rows, lambda row: row[0]).values():
        yield from (
            (*row, rank)
            for rank, row in enumerate(sorted(group, key=sort_key), start=1)
        )


def linear_study(tables, kind):
    rows = [
        (
            *s.key,
            s.name,
            s.d,
            *models.backtest_scores(kind, s.y, s.d),
            *models.forecast(kind, s.y, s.d),
        )
        for s in tables.sheet_series("cases")
        if len(s.y) >= 9 + s.d
    ]
    return append_rank(rows, lambda row: (-row[7], row[3], row[1]))


@register_expectation(STUDY_SCHEMA, 2)
def baseline_study(tables):
    return linear_study(tables, "mean")


@register_expectation(STUDY_SCHEMA, 2)
def ols_study(tables):
    return linear_study(tables, "ols")


@register_expectation(STUDY_SCHEMA, 2, 1e-6)
def lasso_study(tables):
    return linear_study(tables, "lasso")


@register_expectation(
    f"{SERIES_KEY_SCHEMA}, d int, county_name string, series_name string, n_values int, adf_stat double,"
    " p_value double, used_lag int, n_obs int",
    3,
)
def stationarity_study(tables):
    for s in tables.sheet_series("cases"):
        for d in range(s.d + 1):
            z = models.apply_differencing(s.y, d)
            name = f"{s.name}_diff_{d}" if d else s.name
            yield *s.key, d, s.name, name, len(z), *models.dickey_fuller(z)


@register_expectation(
    f"{SERIES_KEY_SCHEMA}, county_name string, n_train int, n_test int, mse double, rmse double",
    2,
    1e-5,
)
def arima_backtest_study(tables):
    for s in tables.sheet_series("cases_dated"):
        if len(s.y) >= 12:
            n_train = math.floor(0.66 * len(s.y))
            _, mse, rmse = models.scores(
                models.prediction_errors(models.arima_walk_forward(s.y), s.y)
            )
            yield *s.key, s.name, n_train, len(s.y) - n_train, mse, rmse


@register_expectation(
    f"{SERIES_KEY_SCHEMA}, county_name string, next_level double, {forecasts()}, place int",
    2,
    1e-4,
)
def arima_outlook_study(tables):
    rows = []
    for s in tables.sheet_series("cases_dated"):
        if len(s.y) >= 12:
            levels, counts = models.arima_forecast(s.y)
            rows.append((*s.key, s.name, levels[0], *counts))
    return append_rank(
        rows, lambda row: ([math.inf if v is None else -v for v in row[4:]], row[1])
    )


def outcome(cell):
    if not stripped(cell):
        return "blank"
    if not cleaned(cell):
        return "withheld"
    return "junk" if number(cleaned(cell)) is None else "number"


def value(cell):
    return number(cleaned(cell)) or 0


@register_expectation("entry_id bigint, cleaned string, outcome string, y double", 1)
def clean_cells(tables):
    for entry in tables.distinct("cell_entries", "entry_id"):
        yield entry.entry_id, cleaned(entry.cell), outcome(entry.cell), value(
            entry.cell
        )


@register_expectation(
    "county_id bigint, measure string, n_entries bigint, n_number bigint, n_blank bigint,"
    " n_withheld bigint, n_junk bigint, n_rescued bigint, total double, total_rescued double",
    2,
)
def cell_quality(tables):
    entries = tables.distinct("cell_entries", "entry_id")
    for key, group in group_by_key(
        entries, lambda entry: (entry.county_id, entry.measure)
    ).items():
        cells = [entry.cell for entry in group]
        counts = map(
            [outcome(cell) for cell in cells].count,
            ("number", "blank", "withheld", "junk"),
        )
        recovered_cells = [
            c for c in cells if outcome(c) == "number" and number(stripped(c)) is None
        ]
        totals = sum(map(value, cells)), sum(map(value, recovered_cells))
        yield *key, len(cells), *counts, len(recovered_cells), *totals


@register_expectation(
    "entry_id bigint, is_valid boolean, label_date date, week_start date", 1
)
def parse_week_labels(tables):
    for entry in tables.distinct("cell_entries", "entry_id"):
        day = label_date(entry.week_label)
        yield entry.entry_id, day is not None, day, day and monday(day)


@register_expectation(f"{CELL_SCHEMA}, first_y double, n_versions bigint", 3)
def stream_cell_upsert(tables):
    def upsert_key(entry):
        return entry.county_id, entry.measure, monday(label_date(entry.week_label))

    valid_entries = [
        e
        for e in tables.distinct("cell_entries", "entry_id")
        if label_date(e.week_label)
    ]
    for key, group in group_by_key(
        sorted(valid_entries, key=lambda entry: entry.entry_id), upsert_key
    ).items():
        yield *key, group[-1].entry_id, value(group[-1].cell), value(
            group[0].cell
        ), len(group)


@register_expectation(CELL_SCHEMA, 3)
def panel_upsert(tables):
    return [row[:5] for row in stream_cell_upsert(tables)]
