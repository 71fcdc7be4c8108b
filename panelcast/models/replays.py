"""Rolling-origin forecasts for measuring how errors grow with the forecast horizon."""

from pyspark.sql import DataFrame

from panelcast.defaults import HORIZON, TEST_WEEKS
from panelcast.models.lagged import LagModel
from panelcast.models.results import explode_forecast_steps
from panelcast.operators.columns import with_columns
from panelcast.operators.series import drop_last_weeks


def replay_forecasts(
    series: DataFrame, model: LagModel, horizon: int = HORIZON
) -> DataFrame:
    """Refit and forecast each series with its last ``cut`` weeks held out, if any weeks remain.

    Adds the model's forecasts and ``actual``, the observed levels within the forecast horizon.
    """
    valid_df = series.filter("cut BETWEEN 0 AND array_size(y) - 1")
    # The optimiser may evaluate this before the filter, so it must be safe for any cut.
    actuals_df = with_columns(
        valid_df, actual=f"slice(y, greatest(array_size(y) - cut, 0) + 1, {horizon})"
    )
    return model.forecast(drop_last_weeks(actuals_df, "cut"), horizon)


def compute_recent_errors(
    series: DataFrame, model: LagModel, first_cut: int = 1
) -> DataFrame:
    """Return ``forecast`` and ``error`` for each ``cut`` (up to ``TEST_WEEKS``) and ``step``.

    The error is null for weeks not yet observed. Series too short to backtest are dropped.
    """
    cuts = f"explode(sequence({first_cut}, {TEST_WEEKS})) AS cut"
    forecasts_df = replay_forecasts(
        series.filter(model.can_backtest()).selectExpr("*", cuts), model
    )
    steps_df = explode_forecast_steps(forecasts_df, "forecast", "actual")
    return with_columns(steps_df, error="double(forecast) - actual")
