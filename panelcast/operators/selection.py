"""Grid search: expanding candidates per series and selecting the one with the lowest error."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, lit, posexplode, row_number


def explode_candidates(
    series: DataFrame, param_name: str, values: Iterable
) -> DataFrame:
    """Explode to one row per series and value, with the value's 0-based index in ``candidate``."""
    return series.select(
        "*", posexplode(lit(list(values))).alias("candidate", param_name)
    )


def explode_param_grid(
    series: DataFrame, param_names: Sequence[str], param_grid: Iterable[tuple]
) -> DataFrame:
    """Like ``explode_candidates``, but each candidate is a tuple of values for ``param_names``."""
    param_arrays = (
        lit(list(values)).alias(name)
        for name, values in zip(param_names, zip(*param_grid))
    )
    exploded = series.select(
        "*", posexplode(arrays_zip(*param_arrays)).alias("candidate", "point")
    )
    return exploded.withColumns(
        {name: col("point")[name] for name in param_names}
    ).drop("point")


def rounded_rmse(decimals: int | None) -> Column:
    """Return ``rmse``, optionally rounded so that floating-point noise cannot break a tie."""
    return col("rmse") if decimals is None else F.round("rmse", decimals)


def flag_best_candidates(
    scores: DataFrame, keys: Sequence[str], decimals: int | None = None
) -> DataFrame:
    """Flag each series' best candidate, and the candidates that improve on all earlier ones.

    Ties go to the earliest candidate. One with a null RMSE is neither ``improved`` nor ``is_best``.
    """
    rmse = rounded_rmse(decimals)
    series_window = Window.partitionBy(*keys)
    preceding_window = series_window.orderBy("candidate").rowsBetween(
        Window.unboundedPreceding, -1
    )
    improved = rmse.isNotNull() & coalesce(
        rmse < F.min(rmse).over(preceding_window), lit(True)
    )
    is_best = col("improved") & rmse.eqNullSafe(F.min(rmse).over(series_window))
    return scores.withColumn("improved", improved).withColumn("is_best", is_best)


def select_best_candidate(
    scores: DataFrame, keys: Sequence[str], decimals: int | None = None
) -> DataFrame:
    """Return each series' lowest-RMSE row, or its first candidate if every RMSE is null."""
    window = Window.partitionBy(*keys).orderBy(
        rounded_rmse(decimals).asc_nulls_last(), "candidate"
    )
    return (
        scores.withColumn("rank", row_number().over(window))
        .filter("rank = 1")
        .drop("rank")
    )
