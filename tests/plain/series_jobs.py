"""Expected results of the jobs that build, audit, reshape and test weekly series."""

import math
from collections import Counter
from datetime import timedelta
from itertools import takewhile

from tests.plain import models
from tests.plain.expectations import register_expectation, forecasts
from tests.plain.models import apply_differencing
from tests.plain.tables import WEEK, finite, group_by_key, monday, week_range

COUNTY_WEEK_SCHEMA = "county_id bigint, week_start date"


@register_expectation(
    f"{COUNTY_WEEK_SCHEMA}, t int, n_weeks int, y bigint, deaths bigint, report_id bigint",
    2,
)
def weekly_panel(tables):
    for county, s in tables.series.items():
        for t, report in enumerate(s.winners):
            yield county, s.weeks[t], t, len(s.y), s.y[t], s.deaths[
                t
            ], report and report.report_id


@register_expectation(
    "county_id bigint, first_week date, last_week date, n_weeks int, n_repeats bigint,"
    " revised_weeks int, missing_weeks int, blank_weeks int, negative_weeks int,"
    " is_constant boolean, readiness string",
    1,
)
def series_audit(tables):
    for county, s in tables.series.items():
        week_by_report_id = {
            report.report_id: monday(report.week_date) for report in s.reports
        }
        n = len(s.y)
        yield (
            county,
            s.weeks[0],
            s.weeks[-1],
            n,
            len(s.reports) - len(week_by_report_id),
            sum(count > 1 for count in Counter(week_by_report_id.values()).values()),
            sum(report is None for report in s.winners),
            sum(report is not None and report.cases is None for report in s.winners),
            sum(y < 0 for y in s.y),
            len(set(s.y)) == 1,
            (
                "too_short"
                if n < 9 + s.d
                else "forecast_only" if n < 21 + s.d else "ready"
            ),
        )


@register_expectation(
    f"{COUNTY_WEEK_SCHEMA}, n_notices bigint, y bigint, late_cases bigint", 2
)
def stream_weekly_notices(tables):
    notices = tables.distinct("case_notices", "notice_id")
    valid_notices = [
        notice
        for notice in notices
        if notice.county_id is not None and notice.confirmed_at
    ]
    for (county, week), group in group_by_key(
        valid_notices, lambda n: (n.county_id, monday(n.confirmed_at))
    ).items():
        late_cases = sum(
            n.cases or 0 for n in group if n.received_at.date() >= week + WEEK
        )
        yield county, week, len(group), sum(n.cases or 0 for n in group), late_cases


@register_expectation(f"{COUNTY_WEEK_SCHEMA}, t int, n_notices bigint, y bigint", 2)
def notices_to_panel(tables):
    totals = {row[:2]: row[2:4] for row in stream_weekly_notices(tables)}
    weeks = {week for _, week in totals}
    for county in {county for county, _ in totals}:
        for t, week in enumerate(week_range(min(weeks), max(weeks))):
            yield county, week, t, *totals.get((county, week), (0, 0))


@register_expectation(
    f"territory_id bigint, place int, county_id bigint, county_name string, {forecasts()}",
    2,
)
def notices_outlook(tables):
    paths = {
        county: models.forecast(
            "ols", tuple(row[4] for row in rows), tables.order(county)
        )
        for county, rows in group_by_key(
            notices_to_panel(tables), lambda row: row[0]
        ).items()
        if county in tables.counties and len(rows) >= 9 + tables.order(county)
    }
    for territory, county_ids in group_by_key(
        paths, lambda i: tables.counties[i].territory_id
    ).items():
        county_ids.sort(key=lambda i: (-paths[i][1], tables.order(i), i))
        for rank, county in enumerate(county_ids[:3], start=1):
            yield territory, rank, county, tables.counties[county].county_name, *paths[
                county
            ]


@register_expectation(
    f"{COUNTY_WEEK_SCHEMA}, y bigint, diff_1 bigint, diff_2 bigint", 2
)
def difference_series(tables):
    for county, s in tables.series.items():
        columns = [(None,) * d + apply_differencing(s.y, d) for d in range(3)]
        yield from ((county, *row) for row in zip(s.weeks, *columns))


@register_expectation(
    f"{COUNTY_WEEK_SCHEMA}, d int, features array<bigint>, label bigint, is_test boolean",
    2,
)
def lag_embedding(tables):
    for county, s in tables.series.items():
        z = apply_differencing(s.y, s.d)
        for i in range(8, len(z)):
            yield county, s.weeks[i + s.d], s.d, z[i - 8 : i], z[i], i >= len(z) - 12


def case_and_death_diffs(series, indices):
    return [
        values[t] - values[t - 1] if 0 < t < len(values) else None
        for t in indices
        for values in (series.y, series.deaths)
    ]


@register_expectation(
    f"{COUNTY_WEEK_SCHEMA}, features array<bigint>, targets array<bigint>, is_complete boolean",
    2,
)
def multivariate_embedding(tables):
    for county, s in tables.series.items():
        for t, week in enumerate(s.weeks):
            window = case_and_death_diffs(s, range(t - 8, t + 4))
            yield county, week, window[:16], window[16:], None not in window


@register_expectation(
    "county_id bigint, scheme string, fold int, week_start date, train_from date, train_to date,"
    " n_train int, actual bigint",
    3,
)
def walk_forward_folds(tables):
    for county, s in tables.series.items():
        labels = apply_differencing(s.y, s.d)[8:]
        for scheme, values, test_start, has_enough_data in (
            ("tail", labels, len(labels) - 12, len(labels) >= 13),
            ("fraction", s.y, math.floor(0.66 * len(s.y)), len(s.y) >= 12),
        ):
            weeks = s.weeks[len(s.y) - len(values) :]
            for i in range(test_start, len(values)) if has_enough_data else ():
                yield county, scheme, i - test_start + 1, weeks[i], weeks[0], weeks[
                    i - 1
                ], i, values[i]


@register_expectation(
    "county_id bigint, d int, last_week date, last_level bigint, last_change bigint,"
    " features array<bigint>",
    1,
)
def forecast_inputs(tables):
    for county, s in tables.series.items():
        if len(s.y) - s.d >= 8:
            yield county, s.d, s.weeks[-1], s.y[-1], s.y[-1] - s.y[
                -2
            ], apply_differencing(s.y, s.d)[-8:]


@register_expectation(
    f"scenario_id bigint, step int, {COUNTY_WEEK_SCHEMA}, level double, forecast bigint",
    2,
)
def undifference_paths(tables):
    for row in tables.rows("change_scenarios"):
        s = tables.series.get(row.county_id)
        if s and row.diff_order in (1, 2) and len(s.y) >= row.diff_order:
            levels = models.invert_differencing(
                s.y, row.diff_order, takewhile(finite, row.changes or [])
            )
            for step, level in enumerate(levels, start=1):
                week = s.weeks[-1] + step * WEEK
                yield row.scenario_id, step, row.county_id, week, level, models.whole(
                    level
                )


@register_expectation(
    "county_id bigint, d int, adf_stat double, p_value double, used_lag int, n_obs int",
    2,
)
def adf_test(tables):
    for county, s in tables.series.items():
        yield from (
            (county, d, *models.dickey_fuller(apply_differencing(s.y, d)))
            for d in range(3)
        )


@register_expectation(
    "county_id bigint, p_value_1 double, p_value_2 double, chosen_d int, is_stationary boolean,"
    " listed_d int",
    1,
)
def choose_diff_order(tables):
    for county, s in tables.series.items():
        p = {d: models.dickey_fuller(apply_differencing(s.y, d))[1] for d in (1, 2)}
        chosen_d = 2 if (p[1] or 0) >= 0.05 else 1
        yield county, p[1], p[2], chosen_d, p[chosen_d] is not None and p[
            chosen_d
        ] < 0.05, s.d


@register_expectation(
    "county_id bigint, d int, week_start date, z bigint, p_value double", 3
)
def stationarity_report(tables):
    for county, s in tables.series.items():
        for d in range(s.d + 1):
            z = apply_differencing(s.y, d)
            p_value = models.dickey_fuller(z)[1]
            yield from ((county, d, *point, p_value) for point in zip(s.weeks[d:], z))


@register_expectation(f"place int, n_name string, drift double, {forecasts()}", 1)
def nation_orders_outlook(tables):
    orders = [order for order in tables.rows("orders") if order.o_orderdate]
    order_dates = sorted(order.o_orderdate.date() for order in orders)
    weeks = (
        week_range(monday(order_dates[0]), monday(order_dates[-1]))
        if order_dates
        else []
    )
    weeks = [
        week
        for week in weeks
        if order_dates[0] <= week <= order_dates[-1] - timedelta(6)
    ]
    nation_by_customer = {
        row.c_custkey: row.c_nationkey for row in tables.rows("customer")
    }
    counts = Counter(
        (nation_by_customer.get(order.o_custkey), monday(order.o_orderdate))
        for order in orders
    )
    rows = []
    nations = tables.rows("nation") if len(weeks) >= 10 else []
    for nation in sorted(nations, key=lambda row: row.n_nationkey):
        y = tuple(counts[nation.n_nationkey, week] for week in weeks)
        drift, _ = models.fit("mean", apply_differencing(y, 1))
        rows.append((nation.n_name, drift, *models.forecast("mean", y, 1)))
    rows.sort(key=lambda row: -row[3])
    return [(rank, *row) for rank, row in enumerate(rows[:3], start=1)]


@register_expectation(
    "l_suppkey bigint, n_weeks int, rmse_mean double, rmse_ols double", 1
)
def supplier_quantity_backtest(tables):
    weekly_quantities = Counter()
    for item in tables.rows("lineitem"):
        if item.l_suppkey is not None and item.l_shipdate:
            quantity = item.l_quantity if finite(item.l_quantity) else 0
            weekly_quantities[item.l_suppkey, monday(item.l_shipdate)] += quantity
    weeks = {week for _, week in weekly_quantities}
    for supplier in {supplier for supplier, _ in weekly_quantities}:
        y = tuple(
            weekly_quantities[supplier, week]
            for week in week_range(min(weeks), max(weeks))
        )
        if len(y) >= 22:
            yield supplier, len(y), *(
                models.backtest_scores(kind, y, 1)[1] for kind in ("mean", "ols")
            )
