"""Compute backtest metrics and explode model results into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from panelcast.functions import arrays
from panelcast.operators.columns import with_columns, unnest

# Errors that would overflow when squared are divided by this factor first.
OVERFLOW_SCALE = 2.0**600

# Reasons for a null result on a series that is long enough to fit.
OVERFLOW_REASON = "a difference or a prediction exceeds the range of a double"
NO_OPTIMUM_REASON = "a fit has no optimum, or its solver ran out of steps"
BIGINT_OVERFLOW_REASON = "a forecast does not fit a bigint"


def with_error_metrics(backtest_df: DataFrame) -> DataFrame:
    """Add ``mae``, ``mse`` and ``rmse``, computed from the arrays ``predicted`` and ``actual``.

    Any null prediction makes all three null, so a model is never scored only on the weeks it could
    predict. ``first_tested`` is the index in ``y`` of the first test week.
    """
    errors = arrays.subtract("predicted", "actual")
    n = "array_size(actual)"
    scored_df = with_columns(
        backtest_df,
        first_tested=f"array_size(y) - {n}",
        mae=f"{arrays.total(errors, 'abs(value)')} / {n}",
        mse=f"{arrays.total(errors, 'value * value')} / {n}",
    )
    scaled_sse = arrays.total(errors, f"pow(value / {OVERFLOW_SCALE}D, 2)")
    rescaled_rmse = f"sqrt({scaled_sse} / {n}) * {OVERFLOW_SCALE}D"
    return with_columns(
        scored_df, rmse=f"if(mse = double('inf'), {rescaled_rmse}, sqrt(mse))"
    )


def failure_reason(results: DataFrame, as_counts: bool = True) -> Column:
    """Return the reason a row's backtest or forecast failed, or null if it did not.

    If ``as_counts`` is false, levels are reported unrounded and need not fit in a bigint.
    """
    prediction_cols = [
        name for name in ("predicted", "level") if name in results.columns
    ]
    computed_cols = [
        name for name in ("z", *prediction_cols) if name in results.columns
    ]
    count_cols = ["forecast"] if as_counts and "level" in prediction_cols else []

    def any_element_matches(names: list[str], predicate: str) -> Column:
        return expr(
            " OR ".join(f"exists({name}, v -> {predicate})" for name in names)
            or "false"
        )

    return (
        when(
            any_element_matches(computed_cols, "abs(v) >= double('inf')"),
            OVERFLOW_REASON,
        )
        .when(any_element_matches(prediction_cols, "v IS NULL"), NO_OPTIMUM_REASON)
        .when(any_element_matches(count_cols, "v IS NULL"), BIGINT_OVERFLOW_REASON)
    )


def explode_test_weeks(backtest_df: DataFrame) -> DataFrame:
    """Explode a backtest into one row per test week, with its index in ``y`` as ``t``."""
    return unnest(backtest_df, "t", "first_tested", "actual", "predicted")


def explode_forecast_steps(forecasts: DataFrame, *array_cols: str) -> DataFrame:
    """Explode ``array_cols`` into one row per forecast ``step``."""
    return unnest(forecasts, "step", 1, *array_cols)
