"""Models that fit each series in a DataFrame independently, without pooling.

``backtest`` and ``forecast`` preserve all rows and columns of a series frame and add result columns,
which are null for series that are too short. They can be chained without a join. Parameters such as
``lags`` accept a constant, or a column for per-series values.
"""

from panelcast.models.arima import Arima
from panelcast.models.linear import LINEAR_MODELS, Linear

__all__ = ["LINEAR_MODELS", "Arima", "Linear"]
