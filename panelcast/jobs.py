"""Registry of jobs by name, used by the CLI and by schedulers."""

from panelcast.plans import (
    arima_studies,
    backtests,
    cells,
    features,
    file_studies,
    fits,
    forecasts,
    monitoring,
    outlooks,
    panels,
    pilot_studies,
    scoring,
    searches,
    sheets,
    stationarity,
    studies,
    upkeep,
)
from panelcast.streaming import backfills

JOBS = {
    job.__name__: job
    for job in (
        studies.forest_study,
        studies.four_model_study,
        studies.stationarity_study,
        studies.ols_study,
        studies.lasso_study,
        studies.baseline_study,
        pilot_studies.pilot_tuning_study,
        file_studies.csv_file_study,
        file_studies.study_csv_files,
        arima_studies.arima_order_study,
        arima_studies.arima_backtest_study,
        arima_studies.arima_outlook_study,
        arima_studies.tuned_arima_forecast,
        sheets.sheet_ingest,
        sheets.dated_sheet_ingest,
        sheets.measures_ingest,
        sheets.sheet_validation,
        sheets.sheet_revisions,
        sheets.sheet_export,
        upkeep.publish_forecasts,
        upkeep.resume_backtests,
        upkeep.panel_upsert,
        upkeep.saved_model_predictions,
        upkeep.incremental_refit,
        upkeep.predict_with_saved_models,
        cells.clean_cells,
        cells.cell_quality,
        cells.parse_week_labels,
        panels.weekly_panel,
        panels.series_audit,
        panels.notices_to_panel,
        features.difference_series,
        features.lag_embedding,
        features.multivariate_embedding,
        features.sheet_embedding,
        features.walk_forward_folds,
        features.forecast_inputs,
        features.undifference_paths,
        stationarity.adf_test,
        stationarity.choose_diff_order,
        stationarity.stationarity_report,
        fits.fit_ols,
        fits.fit_lasso,
        fits.fit_arima,
        fits.fit_arima_configured,
        backtests.backtest_mean,
        backtests.backtest_ols,
        backtests.backtest_lasso,
        backtests.backtest_forest,
        backtests.backtest_arima,
        backtests.backtest_horizons,
        searches.search_lags_forest,
        searches.search_arima_orders,
        searches.search_lags_ols,
        searches.search_lasso_alpha,
        searches.compare_models,
        searches.model_leaderboard,
        forecasts.forecast_mean,
        forecasts.forecast_ols,
        forecasts.forecast_lasso,
        forecasts.forecast_forest,
        forecasts.forecast_arima,
        forecasts.forecast_order2_legacy,
        forecasts.forecast_deaths,
        forecasts.forecast_deaths_from_cases,
        forecasts.as_of_forecast,
        forecasts.auto_order_forecast,
        forecasts.tuned_lags_forecast,
        forecasts.champion_forecast,
        forecasts.configured_forecast,
        forecasts.forecast_arima_configured,
        forecasts.forecast_ranges,
        forecasts.forecast_forest_legacy,
        outlooks.notices_outlook,
        outlooks.nation_orders_outlook,
        outlooks.supplier_quantity_backtest,
        scoring.score_forecasts,
        scoring.best_team,
        scoring.top_by_second_week,
        scoring.top_by_vector,
        scoring.top_three_hits,
        scoring.teams_against_baseline,
        backfills.stream_sheet_ingest,
        backfills.stream_cell_upsert,
        backfills.stream_weekly_notices,
        backfills.stream_forecast_refresh,
        backfills.stream_forecast_errors,
        monitoring.approx_error_quantiles,
        monitoring.approx_change_quantiles,
        monitoring.approx_reporting_counties,
    )
}
