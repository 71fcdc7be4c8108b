"""Mean baseline, OLS and Lasso models on lagged differences."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from panelcast.defaults import HORIZON, LAGS, LassoPenalties
from panelcast.functions import arrays
from panelcast.functions.arrays import Sql
from panelcast.kernels import regression
from panelcast.kernels.batches import (
    SeriesBatch,
    compute_scale_factors,
    settings,
    to_list_array,
)
from panelcast.models.lagged import HAS_EXAMPLE, LagModel
from panelcast.models.tasks import apply_batch_kernel
from panelcast.operators.columns import with_columns

# Listed in order of preference for breaking ties.
LINEAR_MODELS = ("mean", "ols", "lasso")


@dataclass(frozen=True, eq=False)
class Linear(LagModel):
    """One of ``LINEAR_MODELS``, selected by a constant or a column.

    - ``mean`` predicts the mean training label and runs entirely in the JVM.
    - ``ols`` is least squares with an intercept, using the minimum-norm slopes if not unique.
    - ``lasso`` minimises half the mean squared error plus ``alpha`` times the slopes' L1 norm,
      on unscaled features. A missing or null ``alpha`` falls back to ``penalties``.
    """

    name: Column | str
    alpha: Column | float | None = None
    penalties: LassoPenalties = LassoPenalties()

    def __post_init__(self):
        super().__post_init__()
        if isinstance(self.name, str) and self.name not in LINEAR_MODELS:
            raise ValueError(f"name must be one of {LINEAR_MODELS}, got {self.name!r}")
        if isinstance(self.alpha, (int, float)) and not 0 < self.alpha < float("inf"):
            raise ValueError(f"alpha must be positive and finite, got {self.alpha}")

    def fit(self, series: DataFrame) -> DataFrame:
        """Fit on all examples and add ``intercept`` and ``slopes``, oldest lag first."""
        return self._fit(self._named(series), arrays.case_when(HAS_EXAMPLE, "z"))

    @staticmethod
    def predict(features: Sql) -> Sql:
        """Apply a row's ``intercept`` and ``slopes`` to features ordered oldest first."""
        return f"intercept + {arrays.dot('slopes', features)}"

    def _fit(self, series: DataFrame, values: Sql) -> DataFrame:
        drift = arrays.mean(arrays.drop_first(values, "lags"))
        zero_slopes = "array_repeat(0D, lags)"
        baseline = arrays.case_when(
            f"{values} IS NOT NULL", f"array({drift}) || {zero_slopes}"
        )
        default_alpha = (
            f"if(d = 2, {self.penalties.second_order}D, {self.penalties.first_order}D)"
        )
        weights = self._baseline_or(baseline, _fit_weights, values, default_alpha)
        coef_cols = {"intercept": "weights[0]", "slopes": "slice(weights, 2, lags)"}
        return with_columns(series.withColumn("weights", weights), **coef_cols).drop(
            "weights"
        )

    def _walk_forward(self, series: DataFrame, z: Sql, test_weeks: int) -> DataFrame:
        n_train = f"array_size(z) - lags - {test_weeks}"
        initial_sum = arrays.total(f"slice({z}, lags + 1, {n_train} - 1)")
        label_sums = arrays.cumulative_sum(
            f"slice({z}, -{test_weeks + 1}, {test_weeks})", initial_sum
        )
        baseline = f"transform({label_sums}, (label_sum, fold) -> label_sum / ({n_train} + fold))"
        default_alpha = f"{self.penalties.backtest}D"
        predicted = self._baseline_or(
            baseline, _predict_test_folds, z, default_alpha, test_weeks
        )
        return series.withColumn("predicted", predicted)

    def _predict_ahead(
        self, series: DataFrame, train_values: Sql, window: Sql, horizon: int
    ) -> DataFrame:
        initial_state = (
            f"struct({window} AS features, CAST(array() AS array<double>) AS changes)"
        )
        newest_lag = arrays.round_half_even("next") if self.round_feedback else "next"
        next_state = f"""struct(
            array_append(slice(state.features, 2, lags), {newest_lag}) AS features,
            array_append(state.changes, next) AS changes
        )"""
        step = arrays.let("next", self.predict("state.features"), next_state)
        steps = arrays.case_when("slopes IS NOT NULL", f"sequence(1, {horizon})")
        change = f"aggregate({steps}, {initial_state}, (state, step) -> {step}, state -> state.changes)"
        return with_columns(self._fit(series, train_values), change=change)

    def _baseline_or(
        self, baseline: Sql, kernel, values: Sql, default_alpha: Sql, *kernel_args
    ) -> Column:
        """Return ``baseline`` for series using the mean model, and the kernel's result otherwise."""
        if isinstance(self.name, str) and self.name == "mean":
            return expr(baseline)
        penalty = coalesce(lit(self.alpha), expr(default_alpha))
        alpha = when(expr("model = 'lasso'"), penalty)
        kernel_input = expr(arrays.case_when("model IN ('ols', 'lasso')", values))
        fitted = apply_batch_kernel(
            kernel, kernel_input, col("lags"), alpha, *kernel_args
        )
        return when(expr("model = 'mean'"), expr(baseline)).otherwise(fitted)


def direct_forecast(
    target: Sql, companion: Sql, lags: int = LAGS, horizon: int = HORIZON
) -> Column:
    """Forecast ``target`` from its own lags and those of an equal-length ``companion`` series.

    Each forecast step has its own least-squares fit, so predictions are not fed back. Returns null
    for series without a complete training example.
    """
    return apply_batch_kernel(
        _predict_direct_steps, expr(target), expr(companion), lags, horizon
    )


def _iter_example_blocks(batch: SeriesBatch, lags: pa.Array, alpha: pa.Array):
    """Yield row indices, scale factors, examples and penalties for each block fitted together.

    Examples are divided by their series' scale factor. This divides the loss by the factor squared,
    so the penalty is rescaled to match, which leaves the slopes unchanged.
    """
    lags, alpha = settings(lags), settings(alpha)
    for rows in batch.blocks(lags, alpha > 0):
        n_lags = lags[rows[0]]
        if 0 < n_lags < batch.lengths[rows[0]]:
            values = batch.matrix(rows)
            scale = compute_scale_factors(values)
            penalty = alpha[rows] / scale[:, 0] / scale[:, 0]
            yield rows, scale, sliding_window_view(
                values / scale, n_lags + 1, axis=1
            ), penalty


def _fit_weights(series: pa.Array, lags: pa.Array, alpha: pa.Array) -> pa.Array:
    """Return each series' intercept and slopes. A null penalty selects OLS."""
    results = []
    for rows, scale, examples, penalty in _iter_example_blocks(
        SeriesBatch(series), lags, alpha
    ):
        _, n_examples, width = examples.shape
        weights = regression.fit(examples, width - 1, np.array([n_examples]), penalty)[
            :, 0, 0
        ]
        weights[:, :1] *= scale
        results.append((rows, weights))
    return to_list_array(len(series), results)


def _predict_test_folds(
    series: pa.Array, lags: pa.Array, alpha: pa.Array, weeks: pa.Array
) -> pa.Array:
    """Return one-step predictions for each series' last ``weeks``, which is constant across rows."""
    results = [
        (rows, scale * regression.walk_forward(examples, weeks[0].as_py(), penalty))
        for rows, scale, examples, penalty in _iter_example_blocks(
            SeriesBatch(series), lags, alpha
        )
    ]
    return to_list_array(len(series), results)


def _predict_direct_steps(
    target: pa.Array, companion: pa.Array, lags: pa.Array, steps: pa.Array
) -> pa.Array:
    """Predict the target's next ``steps`` values, using the lags of both series as features."""
    targets = SeriesBatch(target)
    companions = SeriesBatch(companion)
    results = []
    for rows in targets.blocks():
        n_lags = lags[0].as_py()
        width = n_lags + steps[0].as_py()
        rows = np.intersect1d(rows, companions.usable)
        if not len(rows) or targets.lengths[rows[0]] < width:
            continue
        exog = companions.matrix(rows)
        endog = targets.matrix(rows)
        exog_windows, endog_windows = (
            sliding_window_view(x, width, axis=1) for x in (exog, endog)
        )
        examples = np.concatenate([exog_windows[..., :n_lags], endog_windows], axis=2)
        train_sizes = np.array([examples.shape[1]])
        weights = regression.fit(
            examples, 2 * n_lags, train_sizes, np.zeros(len(rows))
        )[:, 0]
        latest_features = np.hstack(
            [np.ones((len(rows), 1)), exog[:, -n_lags:], endog[:, -n_lags:]]
        )
        results.append((rows, np.vecdot(weights, latest_features[:, None])))
    return to_list_array(len(target), results)
