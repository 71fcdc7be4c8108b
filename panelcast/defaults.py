"""Default forecasting settings, shared by all jobs unless overridden."""

from typing import NamedTuple

# Number of lagged differences used as features, test window in weeks, and forecast horizon in weeks.
LAGS = 8
TEST_WEEKS = 12
HORIZON = 4

# Number of counties in each territory's outlook, and the forecast step lag models rank them by.
TOP_K = 3
RANKING_STEP = 2

# A unit-root p-value below this counts as evidence of stationarity.
SIGNIFICANCE = 0.05

FOREST_TREES = 2000

# Lasso penalties: for backtests, and for forecasts of first and of second differences.
BACKTEST_ALPHA = 0.01
FIRST_ORDER_ALPHA = 0.1
SECOND_ORDER_ALPHA = 0.001

# ARIMA: default (p, d, q), minimum series length, and the fraction reserved for training.
ARIMA_ORDER = (2, 2, 0)
ARIMA_MIN_WEEKS = 12
TRAIN_FRACTION = 0.66

# Search spaces: lag counts, Lasso penalties, and the maximum p, d and q.
LAG_CANDIDATES = range(2, 12)
ALPHA_CANDIDATES = (SECOND_ORDER_ALPHA, BACKTEST_ALPHA, FIRST_ORDER_ALPHA)
MAX_ARIMA_ORDER = (9, 2, 2)
P_CANDIDATES, D_CANDIDATES, Q_CANDIDATES = (
    range(max_order + 1) for max_order in MAX_ARIMA_ORDER
)

# Forecasts are rounded to this many decimals before they are rounded to counts, so that
# floating-point error around x.5 cannot change the count.
GUARD_DECIMALS = 6

# Errors that agree to this many decimals count as tied when linear models are compared.
SCORE_DECIMALS = 3


class LassoPenalties(NamedTuple):
    """Lasso penalties for backtests and for first- and second-difference forecasts."""

    backtest: float = BACKTEST_ALPHA
    first_order: float = FIRST_ORDER_ALPHA
    second_order: float = SECOND_ORDER_ALPHA
