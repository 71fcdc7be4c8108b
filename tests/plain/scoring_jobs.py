"""Expected results of the jobs that score and rank issued forecasts."""

from collections import Counter

from tests.plain.expectations import register_expectation, forecasts
from tests.plain.models import forecast, scores
from tests.plain.tables import group_by_key

TOP_COUNTIES_SCHEMA = (
    "territory_id bigint, team string, origin_week date, place int, county_id bigint, "
    + forecasts("double")
)


def score_by_group(pairs, key_fn):
    for key, group in group_by_key(pairs, key_fn).items():
        yield key, len(group), *scores([pair.error for pair in group])


@register_expectation(
    "county_id bigint, team string, n_pairs bigint, mae double, mse double, rmse double",
    2,
)
def score_forecasts(tables):
    return [
        (*key, *metrics)
        for key, *metrics in score_by_group(
            tables.pairs, lambda p: (p.county_id, p.team)
        )
    ]


@register_expectation(
    "team string, origin_week date, step int, n_pairs bigint, mae double, rmse double",
    3,
)
def stream_forecast_errors(tables):
    for key, n, mae, _, rmse in score_by_group(
        tables.pairs, lambda p: (p.team, p.origin_week, p.step)
    ):
        yield *key, n, mae, rmse


@register_expectation(
    "county_id bigint, team string, rmse double, n_teams int, n_common int", 1
)
def best_team(tables):
    for county, pairs in group_by_key(
        tables.pairs, lambda pair: pair.county_id
    ).items():
        n_teams = len({pair.team for pair in pairs})
        team_counts = Counter((pair.origin_week, pair.step) for pair in pairs)
        common_pairs = [
            pair
            for pair in pairs
            if team_counts[pair.origin_week, pair.step] == n_teams
        ]
        if common_pairs:
            team_scores = score_by_group(common_pairs, lambda pair: pair.team)
            team, n_common, _, _, rmse = min(
                team_scores, key=lambda row: (round(row[4], 6), row[0])
            )
            yield county, team, rmse, n_teams, n_common


@register_expectation(
    "team string, step int, n_pairs bigint, mae double, baseline_mae double, skill double",
    2,
)
def teams_against_baseline(tables):
    error_rows = []
    for pair in tables.pairs:
        s = tables.series[pair.county_id]
        n_observed = sum(week <= pair.origin_week for week in s.weeks)
        if 1 <= pair.step <= 4 and n_observed >= 9 + s.d:
            baseline = forecast("mean", s.y[:n_observed], s.d)[pair.step - 1]
            error_rows.append(
                (
                    pair.team,
                    pair.step,
                    pair.error,
                    baseline - s.y[n_observed + pair.step - 1],
                )
            )
    for key, rows in group_by_key(error_rows, lambda row: row[:2]).items():
        mae, baseline_mae = (scores([row[i] for row in rows])[0] for i in (2, 3))
        yield *key, len(rows), mae, baseline_mae, (
            1 - mae / baseline_mae if baseline_mae else None
        )


def leaders(tables, sort_key):
    candidates = []
    submissions = group_by_key(
        tables.standing_forecasts, lambda f: (f.county_id, f.team, f.origin_week)
    )
    for (county_id, *submission_key), rows in submissions.items():
        path = [
            {row.step: row.predicted for row in rows}.get(step) for step in range(1, 5)
        ]
        if county_id in tables.counties and None not in path:
            county = tables.counties[county_id]
            candidates.append(
                (
                    (county.territory_id, *submission_key),
                    sort_key(county, path),
                    county_id,
                    path,
                )
            )
    for key, group in group_by_key(candidates, lambda candidate: candidate[0]).items():
        for rank, (_, _, county_id, path) in enumerate(sorted(group)[:3], start=1):
            yield *key, rank, county_id, *path


@register_expectation(TOP_COUNTIES_SCHEMA, 4)
def top_by_second_week(tables):
    return leaders(tables, lambda county, path: (-path[1], county.diff_order == 2))


@register_expectation(TOP_COUNTIES_SCHEMA, 4)
def top_by_vector(tables):
    return leaders(tables, lambda _, path: [-value for value in path])


@register_expectation(
    "team string, origin_week date, n_territories bigint, n_named bigint, n_hits bigint,"
    " hit_rate double",
    2,
)
def top_three_hits(tables):
    counties_by_territory = group_by_key(
        tables.counties, lambda i: tables.counties[i].territory_id
    )
    outcomes = []
    for territory, team, origin, _, county, *_ in top_by_second_week(tables):
        actuals = {
            i: tables.count_after(i, origin, 2)
            for i in counties_by_territory[territory]
        }
        if actuals[county] is not None:
            n_higher = sum(
                y is not None and y > actuals[county] for y in actuals.values()
            )
            outcomes.append((team, origin, territory, n_higher < 3))
    for key, rows in group_by_key(outcomes, lambda row: row[:2]).items():
        n_hits = sum(row[3] for row in rows)
        yield *key, len({row[2] for row in rows}), len(rows), n_hits, n_hits / len(rows)
