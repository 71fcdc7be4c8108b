"""Supervised examples and walk-forward folds, for training models outside this library."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from panelcast.defaults import (
    ARIMA_MIN_WEEKS,
    HORIZON,
    LAGS,
    TEST_WEEKS,
    TRAIN_FRACTION,
)
from panelcast.functions import arrays, csv_text
from panelcast.functions.arrays import Sql
from panelcast.operators.columns import with_columns, with_column_once
from panelcast.operators.partitioning import task_count
from panelcast.operators.sheets import parse_numbers_with_fill

# Cell budget per block of examples, so wider sheets get fewer lines per block.
BLOCK_CELLS = 1 << 18


def explode_positions(series: DataFrame, start: Sql | int = 0) -> DataFrame:
    """Explode to one row per position ``t`` in ``y`` from ``start``, keeping the array columns."""
    positions = arrays.case_when(
        f"{start} < array_size(y)", f"sequence({start}, array_size(y) - 1)"
    )
    return series.selectExpr("*", f"explode({positions}) AS t")


def build_lag_examples(
    series: DataFrame, lags: int = LAGS, test_weeks: int = TEST_WEEKS
) -> DataFrame:
    """Build one example per value of ``z`` that has at least ``lags`` preceding values.

    Adds the columns ``t``, ``features``, ``label`` and ``is_test``.
    """
    return with_columns(
        explode_positions(series, f"d + {lags}"),
        features=f"slice(z, t - d - {lags} + 1, {lags})",
        label="z[t - d]",
        is_test=f"t >= array_size(y) - {test_weeks}",
    )


def build_multivariate_examples(
    series: DataFrame,
    variables: Sequence[str],
    lags: int = LAGS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Build one example per week ``t`` from the weekly differences of several array columns.

    Each of ``variables`` must have the same length as ``y``. ``features`` covers the ``lags`` weeks
    before ``t`` and ``targets`` the ``horizon`` weeks starting at ``t``, both ordered by week, then
    by variable. Differences are null for the first week and for weeks outside the series;
    ``is_complete`` marks the rows that include no such week.
    """
    num_vars = len(variables)
    week_diffs = ", ".join(f"get({name}, i) - get({name}, i - 1)" for name in variables)
    week_indices = f"sequence(-{lags}, array_size(y) + {horizon})"
    padded = with_columns(
        series, changes=f"flatten(transform({week_indices}, i -> array({week_diffs})))"
    )
    return with_columns(
        explode_positions(padded),
        features=f"slice(changes, t * {num_vars} + 1, {lags * num_vars})",
        targets=f"slice(changes, (t + {lags}) * {num_vars} + 1, {horizon * num_vars})",
        is_complete=f"t > {lags} AND t + {horizon} <= array_size(y)",
    ).drop("changes")


def build_sheet_examples(
    sheet_lines: DataFrame,
    lags: int = LAGS,
    target_weeks: int = 1,
    keep_incomplete: bool = False,
) -> DataFrame:
    """Build one example per territory and line ``t`` from all ``n_vars`` undifferenced columns.

    ``features`` covers the ``lags`` lines before ``t`` and ``targets`` the ``target_weeks`` lines
    starting at ``t``, both ordered by line, then by column. With ``keep_incomplete``, windows that
    extend beyond the sheet are kept and padded with nulls. Lines are shuffled once, in blocks that
    overlap by one window, and are expanded into examples only after the shuffle.
    """
    if lags < 1 or target_weeks < 1:
        raise ValueError(
            f"lags and target_weeks must be at least 1, got {lags} and {target_weeks}"
        )
    block_size = (
        f"least({4 * (lags + target_weeks)}, 1 + {BLOCK_CELLS} div (n_vars + 1))"
    )
    data_lines = sheet_lines.filter("t >= 0 AND n_counties > 0").withColumnRenamed(
        "n_counties", "n_vars"
    )
    block_ids = f"sequence(greatest(t - {target_weeks - 1}, 0) div {block_size}, (t + {lags}) div {block_size})"
    block_lines = with_columns(data_lines, block=f"explode({block_ids})")
    block_lines = block_lines.repartition(
        task_count(sheet_lines), "territory_id", "block"
    )
    values = parse_numbers_with_fill(
        expr("transform(sequence(1, n_vars), i -> get(fields, i))")
    )
    blocks = (
        with_column_once(block_lines, "fields", csv_text.split_fields(col("line")))
        .withColumn("y", values)
        .groupBy("territory_id", "n_vars", "block")
        .agg(expr("map_from_entries(collect_list(struct(t, y))) AS lines"))
    )
    exploded = with_columns(blocks, t="explode(map_keys(lines))").filter(
        f"t div {block_size} = block"
    )
    if not keep_incomplete:
        exploded = exploded.filter(
            f"t >= {lags} AND map_contains_key(lines, t + {target_weeks - 1})"
        )

    def flatten_window(start: Sql, end: Sql) -> Sql:
        line_values = "coalesce(lines[i], array_repeat(double(NULL), n_vars))"
        return f"flatten(transform(sequence({start}, {end}), i -> {line_values}))"

    features = flatten_window(f"t - {lags}", "t - 1")
    targets = flatten_window("t", f"t + {target_weeks - 1}")
    examples = with_columns(exploded, features=features, targets=targets)
    return examples.select("territory_id", "t", "n_vars", "features", "targets")


def build_expanding_folds(
    series: DataFrame, lags: int = LAGS, test_weeks: int = TEST_WEEKS
) -> DataFrame:
    """Build one row per ``scheme`` and ``fold``, training on positions ``first_t`` to ``t - 1``.

    The ``tail`` scheme, used by lag models, tests the last differences that have ``lags`` preceding
    values. The ``fraction`` scheme, used by ARIMA, tests the levels after the first
    ``TRAIN_FRACTION`` of the series.
    """
    n = "array_size(y)"
    schemes = f"""
        inline(array(
            ('tail', d + {lags}, {n} - {test_weeks}, {n} - {test_weeks} > d + {lags}),
            ('fraction', 0, int(floor({n} * {TRAIN_FRACTION})), {n} >= {ARIMA_MIN_WEEKS})
        )) AS (scheme, first_t, first_tested, long_enough)
    """
    return with_columns(
        explode_positions(
            series.selectExpr("*", schemes).filter("long_enough"), "first_tested"
        ),
        fold="t - first_tested + 1",
        actual="if(scheme = 'tail', z[t - d], y[t])",
    ).drop("first_tested", "long_enough")
