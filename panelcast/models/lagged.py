"""Base class for models that predict a differenced series from its lags."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from panelcast.defaults import HORIZON, LAGS, TEST_WEEKS
from panelcast.functions import arrays
from panelcast.functions.arrays import Sql
from panelcast.models.results import with_error_metrics
from panelcast.operators.columns import with_columns, with_column_once
from panelcast.operators.series import length

HAS_EXAMPLE = "lags >= 1 AND lags < array_size(z)"


def require_at_least(minimum: int, **params: Column | int) -> None:
    """Fail fast if a constant parameter is below ``minimum``. Columns are not validated."""
    for name, value in params.items():
        if not isinstance(value, Column) and value < minimum:
            raise ValueError(f"{name} must be at least {minimum}, got {value}")


@dataclass(frozen=True, kw_only=True, eq=False)
class LagModel(ABC):
    """A model of ``z``. Each example has one value as label and the previous ``lags`` as features.

    Results include the subclass's ``name`` in the ``model`` column, along with ``lags``.
    """

    lags: Column | int = LAGS
    round_feedback: bool = True

    def __post_init__(self):
        require_at_least(1, lags=self.lags)

    def n_examples(self) -> Column:
        return length("z") - self.lags

    def can_forecast(self) -> Column:
        return length("z") > self.lags

    def can_backtest(self, test_weeks: int = TEST_WEEKS) -> Column:
        return self.n_examples() > test_weeks

    def backtest(self, series: DataFrame, test_weeks: int = TEST_WEEKS) -> DataFrame:
        """Backtest the last ``test_weeks`` examples, refitting on all earlier examples for each.

        Adds the arrays ``actual`` and ``predicted``, and their ``mae``, ``mse`` and ``rmse``.
        """
        require_at_least(1, test_weeks=test_weeks)
        z = arrays.case_when(f"array_size(z) - {test_weeks} > lags AND lags > 0", "z")
        backtest_df = self._walk_forward(self._named(series), z, test_weeks)
        return with_error_metrics(
            with_columns(backtest_df, actual=arrays.tail(z, test_weeks))
        )

    def forecast(
        self, series: DataFrame, horizon: int = HORIZON, legacy: bool = False
    ) -> DataFrame:
        """Fit once, then forecast recursively, feeding each prediction back as the newest lag.

        That lag is rounded unless ``round_feedback`` is off. Adds the arrays ``change`` (predicted
        differences), ``level`` (undifferenced predictions) and ``forecast`` (the levels as counts).

        ``legacy`` reproduces an earlier formula for series with ``d`` = 2, for comparison only: it
        trains on levels, and adds the last weekly change once instead of at every step.
        """
        require_at_least(1, horizon=horizon)
        train_values = "z"
        level = f"if(d = 0, change, {arrays.undifference('change', 'y', 'd')})"
        if legacy:
            initial_level = f"{arrays.last_element('y')} + {arrays.last_change('y')}"
            train_values = "if(d = 2, y, z)"
            level = (
                f"if(d = 2, {arrays.cumulative_sum('change', initial_level)}, {level})"
            )
        window = arrays.case_when(
            HAS_EXAMPLE, f"CAST({arrays.tail('z', 'lags')} AS array<double>)"
        )
        train_values = arrays.case_when(HAS_EXAMPLE, train_values)
        changes_df = self._predict_ahead(
            self._named(series), train_values, window, horizon
        )
        levels_df = with_column_once(changes_df, "level", level)
        return with_columns(levels_df, forecast=arrays.to_counts("level"))

    def _named(self, series: DataFrame) -> DataFrame:
        return with_columns(series, model=lit(self.name), lags=lit(self.lags))

    @abstractmethod
    def _walk_forward(self, series: DataFrame, z: Sql, test_weeks: int) -> DataFrame:
        """Add ``predicted``, which is null where ``z`` is null."""

    @abstractmethod
    def _predict_ahead(
        self, series: DataFrame, train_values: Sql, window: Sql, horizon: int
    ) -> DataFrame:
        """Add ``change`` from the initial features ``window``; null if ``train_values`` is null."""
