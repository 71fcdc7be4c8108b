"""ARIMA models of the series levels, fitted by exact maximum likelihood."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from panelcast.defaults import ARIMA_MIN_WEEKS, ARIMA_ORDER, HORIZON, TRAIN_FRACTION
from panelcast.kernels import arma
from panelcast.kernels.batches import SeriesBatch, settings, to_list_array
from panelcast.models.lagged import require_at_least
from panelcast.models.results import with_error_metrics
from panelcast.models.tasks import apply_batch_kernel
from panelcast.operators.columns import with_columns
from panelcast.operators.partitioning import repartition_by_cost
from panelcast.operators.series import length
from panelcast.sources.outputs import materialise

# Series values per vectorised block. A block iterates until its slowest fit finishes.
# Mixed models loop over time in Python, so long series use larger blocks to amortise that overhead.
LOCKSTEP_VALUES = 1 << 16
MOST_LOCKSTEP_VALUES = 1 << 19

# Maximum folds per block row, for pure AR models and for models with MA terms.
PURE_FOLDS, MIXED_FOLDS = 1024, 64
# Series length from which running sums are faster than fitting each AR fold separately.
INCREMENTAL_MIN_WEEKS = 256
# Estimated fit time per AR term in microseconds: a base cost, and a cost per week and MA term.
FIT_MICROS, WEEK_MICROS = 25, 3

FIT_FIELDS = ("next_level", "mu", "sigma2", "log_likelihood")


@dataclass(frozen=True, eq=False)
class Arima:
    """Model ``y``, differenced ``d`` times, as a stationary, invertible Gaussian ARMA(p, q).

    A mean is fitted only if ``d`` is 0. Results are null if the solver reaches its iteration limit
    or the likelihood has no maximum. The latter happens when a series follows noiseless trends or
    cycles, or is short relative to ``p``.
    """

    p: Column | int = ARIMA_ORDER[0]
    d: Column | int = ARIMA_ORDER[1]
    q: Column | int = ARIMA_ORDER[2]
    train_share: float = TRAIN_FRACTION

    def __post_init__(self):
        require_at_least(0, p=self.p, d=self.d, q=self.q)
        if not 0 < self.train_share < 1:
            raise ValueError(
                f"train_share must lie between 0 and 1, got {self.train_share}"
            )

    @staticmethod
    def can_fit() -> Column:
        return expr(f"array_size(y) >= {ARIMA_MIN_WEEKS}")

    def n_train(self) -> Column:
        """Return the default number of weeks in a backtest's initial training window."""
        return expr(f"int(floor(array_size(y) * {self.train_share}))")

    def dealt(
        self, series: DataFrame, n_fits: Column | int = 1, *key_cols: str
    ) -> DataFrame:
        """Repartition series to balance the estimated cost of ``n_fits`` fits per series.

        Rows are identified by ``key_cols``, or by a hash of all columns if none are given.
        """
        micros_per_term = FIT_MICROS + WEEK_MICROS * length() * self.q
        cost_seconds = micros_per_term * 1e-6 * (self.p + 1) * n_fits
        return repartition_by_cost(
            series, cost_seconds, *(key_cols or [_fingerprint()])
        )

    def fit(self, series: DataFrame) -> DataFrame:
        """Add ``FIT_FIELDS`` and the coefficients ``ar`` and ``ma``, most recent lag first."""
        fields = {name: expr(f"fit[{i}]") for i, name in enumerate(FIT_FIELDS)}
        valid_fit = when(fields["next_level"].isNotNull(), col("fit"))
        fields["ar"] = F.slice(valid_fit, len(FIT_FIELDS) + 1, self.p)
        fields["ma"] = F.slice(valid_fit, self.p + len(FIT_FIELDS) + 1, self.q)
        return (
            series.withColumn("fit", self._run(_estimate_parameters))
            .withColumns(fields)
            .drop("fit")
        )

    def backtest(self, series: DataFrame, test_weeks: int | None = None) -> DataFrame:
        """Run a walk-forward backtest, refitting on all earlier observed levels for each test week.

        Tests the last ``test_weeks``, or by default all weeks after ``n_train``. Adds the arrays
        ``actual`` and ``predicted``, and their ``mae``, ``mse`` and ``rmse``.

        Folds are split into blocks, which are materialised and repartitioned by cost. With a constant
        order and no MA terms, single-block series are cheaper to evaluate without a shuffle.
        """
        n_test = length() - self.n_train() if test_weeks is None else test_weeks
        require_at_least(1, test_weeks=n_test)
        n_test = when(self.can_fit() & (length() - n_test > self.d), lit(n_test))
        df = series.withColumn("actual", F.slice("y", -n_test, n_test)).drop(
            "predicted"
        )
        if (
            any(isinstance(param, Column) for param in (self.p, self.d, self.q))
            or self.q > 0
        ):
            return with_error_metrics(self._test_in_blocks(df))

        is_long = coalesce(length("actual") > PURE_FOLDS, lit(False))
        predicted = self._run(_predict_test_folds, when(~is_long, n_test))
        backtest_df = materialise(
            df.withColumns({"predicted": predicted, "is_long": is_long})
        )
        if (long_df := backtest_df.where("is_long").drop("predicted")).count():
            backtest_df = backtest_df.where("NOT is_long").unionByName(
                self._test_in_blocks(long_df)
            )
        return with_error_metrics(backtest_df.drop("is_long"))

    def forecast(self, series: DataFrame, horizon: int = HORIZON) -> DataFrame:
        """Forecast recursively, appending each week's rounded forecast to the series and refitting.

        Adds the arrays ``level`` and ``forecast`` (``level`` rounded half to even).
        """
        require_at_least(1, horizon=horizon)
        counts = expr("transform(level, value -> try_cast(rint(value) AS bigint))")
        levels_df = series.withColumn("level", self._run(_forecast_with_refit, horizon))
        return levels_df.withColumn("forecast", counts)

    def _test_in_blocks(self, df: DataFrame) -> DataFrame:
        """Backtest in blocks of folds.

        Each block holds the values up to its last fold. The final block also holds the input row.
        """
        order = {"p": lit(self.p), "d": lit(self.d), "q": lit(self.q)}
        max_folds = when(order["q"] > 0, MIXED_FOLDS).otherwise(PURE_FOLDS)
        indexed_df = df.select(
            monotonically_increasing_id().alias("row_no"),
            _fingerprint().alias("fingerprint"),
            struct("*").alias("row"),
            length("actual").alias("n_test"),
            ceil(length("actual") / max_folds).alias("n_blocks"),
            *(value.alias(name) for name, value in order.items()),
        )
        exploded_df = with_columns(
            indexed_df, blocks_after="explode_outer(sequence(0, n_blocks - 1))"
        )
        later_folds = "(blocks_after * n_test) div n_blocks"
        blocks_df = with_columns(
            exploded_df,
            y=f"slice(row.y, 1, int(array_size(row.y) - {later_folds}))",
            folds=f"int(((blocks_after + 1) * n_test) div n_blocks - {later_folds})",
            row="if(blocks_after > 0, NULL, row)",
        )
        model = Arima(*map(col, order))
        n_folds = col("folds")
        balanced_df = model.dealt(blocks_df, n_folds, "fingerprint", "blocks_after")
        fitted_df = balanced_df.withColumn(
            "part", model._run(_predict_test_folds, n_folds)
        )
        sorted_parts = (
            "sort_array(collect_list(struct(blocks_after, part)), false).part"
        )
        agg_exprs = expr("first(row, true) AS row"), expr(
            f"flatten({sorted_parts}) AS predicted"
        )
        return fitted_df.groupBy("row_no").agg(*agg_exprs).select("row.*", "predicted")

    def _run(self, kernel, *kernel_args: Column | int) -> Column:
        levels = when(self.can_fit() & (length() > self.d), col("y"))
        return apply_batch_kernel(kernel, levels, self.p, self.d, self.q, *kernel_args)


def _fingerprint() -> Column:
    return xxhash64(struct("*").cast("string"))


def _fit(levels: np.ndarray, n: np.ndarray, orders: np.ndarray) -> arma.ArmaFits:
    """Fit the first ``n`` levels of each row; ``expected`` is the predicted next level."""
    p, d, q = orders
    x, level_offset = levels, 0.0
    for diff_order in range(d.max()):
        needs_diff = d > diff_order
        level_offset += np.where(needs_diff, x[np.arange(len(x)), n - 1], 0.0)
        x = np.where(needs_diff[:, None], np.diff(x, append=0.0), x)
        n = n - needs_diff
    fits = arma.fit(x, n, p, q, has_mean=d == 0)
    return fits._replace(expected=fits.expected + level_offset)


def _group_fits_into_blocks(n: np.ndarray, orders: np.ndarray) -> Iterator[np.ndarray]:
    """Yield fit indices in blocks of similar order and length, keeping pure AR models separate."""
    p, _, q = orders
    # Bucket lengths by powers of two so that one long series cannot inflate a whole block.
    length_bucket = np.frexp(n // 128)[1]
    group_keys = 2 * length_bucket + (q > 0)
    for key in np.unique(group_keys):
        indices = np.flatnonzero(group_keys == key)
        indices = indices[np.lexsort((n[indices], p[indices], q[indices]))]
        target_size = MIXED_FOLDS * n[indices].max() * (key % 2)
        block_size = np.clip(target_size, LOCKSTEP_VALUES, MOST_LOCKSTEP_VALUES)
        yield from np.array_split(
            indices, min(len(indices), -(-n[indices].sum() // block_size))
        )


def _unpack_inputs(
    series: pa.Array, *order: pa.Array
) -> tuple[SeriesBatch, np.ndarray]:
    return SeriesBatch(series), np.stack([settings(param) for param in order])


def _estimate_parameters(
    series: pa.Array, p: pa.Array, d: pa.Array, q: pa.Array
) -> pa.Array:
    """Return each series' ``FIT_FIELDS``, followed by its ``p`` AR and ``q`` MA coefficients."""
    batch, orders = _unpack_inputs(series, p, d, q)
    results = []
    for block in _group_fits_into_blocks(
        batch.lengths[batch.usable], orders[:, batch.usable]
    ):
        rows = batch.usable[block]
        *fields, ar, ma = _fit(batch.matrix(rows), batch.lengths[rows], orders[:, rows])
        for n_ar, n_ma in np.unique(orders[::2, rows], axis=1).T:
            same_order = (orders[0, rows] == n_ar) & (orders[2, rows] == n_ma)
            values = np.column_stack([*fields, ar[:, :n_ar], ma[:, :n_ma]])
            results.append((rows[same_order], values[same_order]))
    return to_list_array(len(batch), results)


def _predict_test_folds(
    series: pa.Array, p: pa.Array, d: pa.Array, q: pa.Array, weeks: pa.Array
) -> pa.Array:
    """Return one-step predictions for the last ``weeks`` of each series.

    Long pure AR series are fitted incrementally in one pass. Other folds are fitted in vectorised blocks.
    """
    batch, orders = _unpack_inputs(series, p, d, q)
    n_test = np.zeros(len(batch), np.int32)
    n_test[batch.usable] = settings(weeks)[batch.usable]
    offsets = np.append(0, n_test.cumsum())
    rows = np.repeat(np.arange(len(batch)), n_test)
    n_train = batch.lengths[rows] - offsets[rows + 1] + np.arange(len(rows))

    predicted = np.empty(len(rows))
    is_incremental = (
        (orders[2] == 0) & (batch.lengths >= INCREMENTAL_MIN_WEEKS) & (n_test > 0)
    )
    for row in np.flatnonzero(is_incremental):
        (p, d, _), folds = orders[:, row], slice(offsets[row], offsets[row + 1])
        with np.errstate(all="ignore"):
            diffs = [np.diff(batch.row(row), diff_order) for diff_order in range(d + 1)]
        # Fall back to a full fit if there are too few values per coefficient or differences overflow.
        is_incremental[row] = (
            n_train[folds][0] - d > arma.SCARCE_VALUES * p
            and np.isfinite(diffs[d]).all()
        )
        if is_incremental[row]:
            level_offset = sum(
                diffs[diff_order][n_train[folds] - diff_order - 1]
                for diff_order in range(d)
            )
            expected = arma.predict_prefixes(
                diffs[d], n_train[folds] - d, p, has_mean=d == 0
            )
            predicted[folds] = expected + level_offset

    refit_folds = np.flatnonzero(~is_incremental[rows])
    for block in _group_fits_into_blocks(
        n_train[refit_folds], orders[:, rows[refit_folds]]
    ):
        folds = refit_folds[block]
        fits = _fit(batch.matrix(rows[folds]), n_train[folds], orders[:, rows[folds]])
        predicted[folds] = fits.expected
    values = pa.array(predicted, from_pandas=True)
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(n_test == 0))


def _forecast_with_refit(
    series: pa.Array, p: pa.Array, d: pa.Array, q: pa.Array, steps: pa.Array
) -> pa.Array:
    """Return unrounded forecasts for the next ``steps`` levels of each series."""
    batch, orders = _unpack_inputs(series, p, d, q)
    results = []
    for block in _group_fits_into_blocks(
        batch.lengths[batch.usable], orders[:, batch.usable]
    ):
        rows = batch.usable[block]
        horizon = steps[0].as_py()
        levels = np.pad(batch.matrix(rows), ((0, 0), (0, horizon)))
        n = batch.lengths[rows]
        forecasts = np.empty((len(rows), horizon))
        # A failed fit appends NaN, which propagates to all later fits of that series.
        for step in range(horizon):
            forecasts[:, step] = _fit(levels, n + step, orders[:, rows]).expected
            levels[np.arange(len(rows)), n + step] = np.rint(forecasts[:, step])
        results.append((rows, forecasts))
    return to_list_array(len(batch), results)
