"""Tune hyperparameters on a few pilot counties and apply them across each territory."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from panelcast.defaults import SCORE_DECIMALS
from panelcast.models import Forest, Linear
from panelcast.models.evaluation import model_results, study_tables
from panelcast.models.tuning import backtest_lag_counts
from panelcast.operators.ranking import forecast_columns
from panelcast.operators.selection import (
    flag_best_candidates,
    explode_candidates,
    explode_param_grid,
)
from panelcast.operators.series import length, with_differences
from panelcast.operators.sheets import SERIES_KEYS
from panelcast.plans.inputs import load_case_sheet_series
from panelcast.protocol import Protocol
from panelcast.sources.outputs import OutputDirectory, PartitionedOutput, materialise

LASSO = "lasso"
SELECTION_KEYS = ["territory_id", "model"]
SELECTION_COLUMNS = ("lags", "alpha", "score")


def pilot_tuning_study(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Tune random forest and Lasso on each territory's pilots, then evaluate all of its counties.

    Pilots are the sheet series flagged ``tune_lags`` that are long enough for every candidate. The
    grid search runs on first differences, over ``lag_grid`` for the forest and over all pairs of
    ``lag_grid`` and ``alpha_grid`` for the Lasso. A candidate's ``score`` is its mean RMSE over the
    territory's pilots, or null if it fails on any of them. The lowest score is selected, with ties
    broken by fewer lags, then by lower penalty. The selected ``alpha`` overrides all three
    penalties. Territories with no valid candidate fall back to ``lags`` and those penalties.

    ``settings`` are ``Protocol`` fields. Writes the tables from ``study_tables``, plus
    ``candidates``, which holds each candidate's RMSE per pilot with its ``score`` and ``is_best``.
    """
    protocol = Protocol(**settings)
    outputs = OutputDirectory(spark, output_dir)
    series = materialise(
        load_case_sheet_series(spark, input_dir, fill_value=protocol.fill_value)
    )
    trials = materialise(_evaluate_pilot_candidates(series, protocol))
    scores = materialise(_score_by_territory(trials))

    best_params = scores.filter("is_best").select(*SELECTION_KEYS, *SELECTION_COLUMNS)
    series_by_model = explode_candidates(series, "model", [Forest.name, LASSO])
    tuned_series = series_by_model.join(best_params, SELECTION_KEYS, "left").fillna(
        {"lags": protocol.lags}
    )
    common_kwargs = {"lags": col("lags"), "round_feedback": protocol.round_feedback}
    forest_results, lasso_results = (
        model_results(
            model,
            tuned_series.filter(col("model") == model.name),
            protocol,
            details=SELECTION_COLUMNS,
        )
        for model in (
            Forest(SERIES_KEYS, protocol.trees, **common_kwargs),
            Linear(LASSO, col("alpha"), protocol.penalties, **common_kwargs),
        )
    )
    candidate_scores = scores.select(*SELECTION_KEYS, "candidate", "score", "is_best")
    written_tables = outputs.write_all(
        **study_tables(
            materialise(forest_results.unionByName(lasso_results)),
            protocol,
            *SELECTION_COLUMNS,
        ),
        candidates=PartitionedOutput(
            trials.join(candidate_scores, [*SELECTION_KEYS, "candidate"]), "model"
        ),
    )
    result_columns = "mae", "rmse", *forecast_columns(protocol.horizon), "place"
    return written_tables["forecasts"].select(
        *SERIES_KEYS, "model", "county_name", "d", *SELECTION_COLUMNS, *result_columns
    )


def _evaluate_pilot_candidates(series: DataFrame, protocol: Protocol) -> DataFrame:
    """Return the backtest ``rmse`` for each model, ``candidate`` and pilot county."""
    lag_candidates = protocol.lag_candidates
    test_weeks = protocol.test_weeks
    pilots = with_differences(series.filter("tune_lags"), 1).filter(
        length("z") > lag_candidates[-1] + test_weeks
    )
    forest_model = Forest((*SERIES_KEYS, "lags"), protocol.trees)
    forest_trials = backtest_lag_counts(
        pilots, forest_model, test_weeks, lag_candidates
    )
    grid = explode_param_grid(
        pilots, ["lags", "alpha"], product(lag_candidates, protocol.alpha_candidates)
    )
    lasso_trials = Linear(LASSO, col("alpha"), lags=col("lags")).backtest(
        grid, test_weeks
    )
    trials = forest_trials.unionByName(lasso_trials, allowMissingColumns=True)
    return trials.select(
        *SERIES_KEYS, "county_name", "model", "candidate", "lags", "alpha", "rmse"
    )


def _score_by_territory(trials: DataFrame) -> DataFrame:
    mean_rmse_or_null = expr("if(count(rmse) = count(*), avg(rmse), NULL) AS rmse")
    mean_scores = trials.groupBy(*SELECTION_KEYS, "candidate", "lags", "alpha").agg(
        mean_rmse_or_null
    )
    return flag_best_candidates(
        mean_scores, SELECTION_KEYS, SCORE_DECIMALS
    ).withColumnRenamed("rmse", "score")
