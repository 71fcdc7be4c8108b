"""Large-scale forecasting of weekly time series on Apache Spark."""

from panelcast.models import Arima, Linear
from panelcast.operators.series import weekly_series, with_differences

__all__ = ["Arima", "Linear", "weekly_series", "with_differences"]
