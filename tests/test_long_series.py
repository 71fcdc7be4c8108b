"""Test that splitting long backtests into blocks and partitioning by cost preserves results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from panelcast.kernels import arma
from panelcast.models import Arima, arima
from panelcast.operators import partitioning
from panelcast.operators.partitioning import repartition_by_cost
from tests.plain import models
from tests.plain.expectations import collect_rows
from tests.test_models import make_series_df, walk

LONG_SERIES = {
    "walk": walk(1, 450),
    "stray early date": [5, *[0] * 345, *walk(2, 104)],
    "stray late date": [*walk(2, 104), *[0] * 345, 7],
    "constant at first": [*[7] * 346, *walk(3, 104)],
    "no maximum at first": [*np.arange(346) ** 2, *walk(4, 104)],
    "too large to square": walk(5, 450) * 1e200,
}


def fold_predictions(y, order, n_folds):
    params = (pa.array([value]) for value in (*order, n_folds))
    return arima._predict_test_folds(pa.array([np.array(y, float)]), *params)[0].as_py()


@pytest.fixture
def dealt(monkeypatch):
    """Capture these tests' repartitioned fold-block DataFrames, tagged with partition IDs."""
    block_dfs, original_repartition = [], Arima.dealt

    def repartition_spy(model, series_df, *args):
        result_df = original_repartition(model, series_df, *args)
        if (
            "folds" in series_df.columns
            and "name" in series_df.schema["row"].dataType.names
        ):
            block_dfs.append(result_df.withColumn("task", spark_partition_id()))
        return result_df

    monkeypatch.setattr(Arima, "dealt", repartition_spy)
    return block_dfs


@pytest.mark.parametrize("order", [(2, 2, 0), (0, 0, 0), (3, 0, 0), (5, 1, 0)])
@pytest.mark.parametrize("name", LONG_SERIES)
def test_running_sum_predictions_match_refitting_each_fold(name, order):
    y = np.array(LONG_SERIES[name], float)
    train_sizes = np.arange(297, 450)
    orders = np.repeat(np.array(order)[:, None], len(train_sizes), axis=1)
    expected = arima._fit(
        np.tile(y, (len(train_sizes), 1)), train_sizes, orders
    ).expected
    actual = np.array(fold_predictions(y, order, len(train_sizes)), float)
    np.testing.assert_allclose(actual, expected, rtol=1e-6, atol=1e-6)


@pytest.mark.parametrize(
    "order, seed", [((9, 0, 0), 4), ((9, 1, 0), 4), ((9, 0, 0), 6)]
)
def test_folds_after_exact_cycle_are_independent_of_block_start(order, seed):
    y = np.array([*[3, 9] * 250, *walk(seed, 100)], float)
    train_sizes = np.arange(500, 600)
    orders = np.repeat(np.array(order)[:, None], len(train_sizes), axis=1)
    expected = arima._fit(
        np.tile(y, (len(train_sizes), 1)), train_sizes, orders
    ).expected
    for n_folds in (100, 204):
        actual = np.array(fold_predictions(y, order, n_folds), float)[
            -len(train_sizes) :
        ]
        np.testing.assert_allclose(actual, expected, rtol=1e-5, atol=1e-5)


def test_ar_block_scans_history_once(monkeypatch):
    read_sizes, original_lagged = [], arma._lagged
    monkeypatch.setattr(
        arma, "_lagged", lambda x, p: read_sizes.append(x.size) or original_lagged(x, p)
    )
    assert None not in fold_predictions(walk(1, 20_000), (2, 2, 0), arima.PURE_FOLDS)
    assert sum(read_sizes) <= 20_000


def test_skewed_backtest_splits_long_series_across_partitions(spark, dealt):
    series = {"long": walk(1, 9000), "short": walk(2, 30), "too short": [1, 2]}
    results = {
        row.name: row
        for row in Arima().backtest(make_series_df(spark, **series)).collect()
    }
    assert dealt[0].count() == 3 and dealt[0].select("task").distinct().count() > 1
    assert results["too short"].predicted is None
    expected = models.arima_walk_forward(tuple(series["short"]))
    assert results["short"].predicted == pytest.approx(expected, abs=1e-3)

    long_row = results["long"]
    assert long_row.actual == series["long"][5940:].tolist()
    train_sizes = np.array([5940, 6959, 6960, 7980, 8999])
    orders = np.repeat([[2], [2], [0]], len(train_sizes), axis=1)
    expected = arima._fit(
        np.tile(series["long"] * 1.0, (len(train_sizes), 1)), train_sizes, orders
    ).expected
    assert np.array(long_row.predicted)[train_sizes - 5940] == pytest.approx(
        expected, abs=1e-5
    )


def test_mixed_arma_blocks_are_reassembled_in_order(spark, dealt):
    rows = (
        Arima(1, 1, 1)
        .backtest(make_series_df(spark, a=walk(1, 200), b=[1]), 140)
        .collect()
    )
    predicted = {row.name: row.predicted for row in rows}
    assert dealt[0].filter("folds > 0").count() == 3 and predicted["b"] is None
    assert predicted["a"] == pytest.approx(
        fold_predictions(walk(1, 200), (1, 1, 1), 140), abs=1e-3
    )


def test_repartition_by_cost_preserves_rows_and_ignores_input_partitioning(spark):
    cost_seconds = expr("if(id % 100 = 0, 20, if(id = 1, NULL, 0.1))")
    input_df = spark.range(2000).withColumn("row", cost_seconds)

    def get_partition_assignments(df):
        partitioned_df = repartition_by_cost(df, col("row"), "id")
        return sorted(
            collect_rows(
                partitioned_df.select("id", spark_partition_id(), expr("double(row)"))
            )
        )

    actual = get_partition_assignments(input_df)
    assert actual == get_partition_assignments(input_df.repartition(7)) and [
        row[0] for row in actual
    ] == list(range(2000))
    partition_costs = np.bincount(
        [row[1] for row in actual], [row[2] or 0 for row in actual]
    )
    assert (
        len(partition_costs) == 20
        and partition_costs.max() <= partitioning.TARGET_TASK_SECONDS + 20
    )
