"""Test hyperparameter tuning on pilot counties against a Python reference, using synthetic data."""

from datetime import datetime
from itertools import product
from statistics import mean
from types import SimpleNamespace

import numpy as np
import pytest

from panelcast import cli
from tests.awkward import sheet, write_tables
from tests.plain import models
from tests.plain.expectations import (
    assert_same_rows,
    forecasts,
    collect_rows,
    schema_ddl,
)
from tests.plain.tables import InputTables, group_by_key

LAGS, ALPHAS = (2, 3, 5), (0.5, 30.0)
CLI_OPTIONS = "--lag-grid 5 2 3 --alpha-grid 30 0.5 --trees 20 --leaders 2"
PENALTY_OPTIONS = "--backtest-alpha 9 --first-order-alpha 4 --second-order-alpha 70"
# Territory ID -> (number of weeks, county names). Pilots need 19 weeks for five lags.
TERRITORIES = {
    1: (30, ["Pilot", "Pilot twice", "Other", "Other twice"]),
    2: (30, ["Other", "Other twice"]),
    3: (19, ["Pilot"]),
    4: (18, ["Pilot"]),
    5: (30, ["Pilot flat", "Other"]),
    6: (6, ["Other"]),
}


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    rng = np.random.default_rng(0)
    tables = {"count_sheets": [], "counties": []}
    for territory, (weeks, names) in TERRITORIES.items():
        columns = [
            rng.integers(-20, 22, weeks).cumsum() * ("flat" not in name)
            for name in names
        ]
        delivery = (
            "cases",
            "a.csv",
            sheet(names, columns).encode(),
            datetime(2022, 1, 1),
        )
        tables["count_sheets"].append((territory, territory, *delivery))
        for name in names:
            settings = 1 + ("twice" in name), "Pilot" in name
            tables["counties"].append(
                (len(tables["counties"]), territory, name, *settings)
            )
    folder = write_tables(spark, tmp_path_factory.mktemp("pilots"), tables)
    options = f"{CLI_OPTIONS} {PENALTY_OPTIONS}".split()
    cli.main(["pilot_tuning_study", folder, "--output", f"{folder}/out", *options])
    series = group_by_key(
        InputTables(folder).sheet_series("cases"), lambda county: county.key[0]
    )
    return SimpleNamespace(
        series=series, table=lambda t: spark.read.parquet(f"{folder}/out/{t}")
    )


def expected_lasso_rows(counties, lags, alphas, default_alphas):
    """Yield the expected Lasso rows for one territory.

    ``default_alphas`` holds the backtest, first-order and second-order penalties to use when the
    territory has no eligible pilot county.
    """
    pilots = [
        county.y
        for county in counties
        if county.tune_lags and len(county.y) >= max(lags) + 14
    ]
    scores = {
        candidate: mean(
            models.backtest_scores("lasso", y, 1, *candidate)[1] for y in pilots
        )
        for candidate in (product(lags, alphas) if pilots else ())
    }
    n_lags, alpha = best = min(
        scores, key=lambda params: round(scores[params], 3), default=(8, None)
    )
    for county in counties:
        if len(county.y) > n_lags + county.d:
            errors = models.backtest_scores(
                "lasso", county.y, county.d, n_lags, alpha or default_alphas[0]
            )
            forecast = models.forecast(
                "lasso", county.y, county.d, n_lags, alpha or default_alphas[county.d]
            )
            yield *county.key, "lasso", county.name, county.d, *best, scores.get(
                best
            ), *errors, *forecast


def test_lasso_uses_best_params_per_territory_or_default_alphas(study):
    result = study.table("result")
    assert schema_ddl(result) == (
        "territory_id bigint, column_no int, model string, county_name string, d int, lags int,"
        f" alpha double, score double, mae double, rmse double, {forecasts()}, place int"
    )
    territories = study.series.values()
    expected = [
        row
        for counties in territories
        for row in expected_lasso_rows(counties, LAGS, ALPHAS, (9, 4, 70))
    ]
    assert_same_rows(
        collect_rows(result.filter("model = 'lasso'").drop("place")), expected, 3, 1e-6
    )
    assert {row[0] for row in expected if row[7] is not None} == {1, 3, 5}


def test_scores_and_best_params_match_candidates_table(study):
    results = group_by_key(
        study.table("result").collect(), lambda row: (row.territory_id, row.model)
    )
    trials = group_by_key(
        study.table("candidates").collect(), lambda row: (row.territory_id, row.model)
    )
    assert (len(trials[1, "forest"]), len(trials[1, "lasso"])) == (2 * 3, 2 * 6)
    for key, rows in results.items():
        candidates = group_by_key(
            trials.get(key, []), lambda row: (row.lags, row.alpha, row.score)
        )
        best = min(
            candidates, key=lambda c: (round(c[2], 3), c), default=(8, None, None)
        )
        assert {(row.lags, row.alpha, row.score) for row in rows} == {best}
        for candidate, pilots in candidates.items():
            assert candidate[2] == pytest.approx(mean(row.rmse for row in pilots))
            assert {row.is_best for row in pilots} == {candidate == best}
    assert results[5, "forest"][0].lags == 2


def test_every_county_is_backtested_and_ranked_or_reported_as_too_short(study):
    result = study.table("result").collect()
    backtests = group_by_key(
        study.table("backtests").collect(), lambda row: (*row[:2], row.model)
    )
    for row in result:
        errors = [week.predicted - week.actual for week in backtests.get(row[:3], [])]
        assert row.rmse == (pytest.approx(models.scores(errors)[2]) if errors else None)
    for rows in group_by_key(
        result, lambda row: (row.territory_id, row.model)
    ).values():
        sorted_rows = sorted(
            rows, key=lambda row: (-row.forecast_2, row.d, row.column_no)
        )
        assert [row.place for row in sorted_rows] == list(range(1, len(rows) + 1))
    top_ranked = collect_rows(
        study.table("top_three").select("territory_id", "column_no", "model")
    )
    assert sorted(top_ranked) == sorted(row[:3] for row in result if row.place <= 2)
    reasons = dict(
        collect_rows(study.table("too_short").select("territory_id", "reason"))
    )
    assert reasons == {4: "too short to backtest", 6: "too short to forecast"}
