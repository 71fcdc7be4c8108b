"""Jobs that test the weekly feed for unit roots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from panelcast.defaults import SIGNIFICANCE
from panelcast.models.stationarity import (
    TEST_FIELDS,
    order_by_test,
    p_value_after,
    unit_root_tests,
)
from panelcast.operators.columns import unnest
from panelcast.operators.register import with_configured_diff_order
from panelcast.operators.series import week_at
from panelcast.plans.inputs import load_case_series
from panelcast.sources.tables import read_table


def adf_test(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each county's series at differencing orders 0-2."""
    return unit_root_tests(load_case_series(spark, input_dir), 2).select(
        "county_id", "d", *TEST_FIELDS
    )


def choose_diff_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select differencing order 1 or 2 per county by ADF test, alongside the configured order."""
    p_value_1 = col("p_value_1")
    p_value_2 = col("p_value_2")
    diff_order = order_by_test(p_value_1)
    is_stationary = when(diff_order == 2, p_value_2).otherwise(p_value_1) < SIGNIFICANCE
    return (
        _load_cases_with_diff_order(spark, input_dir)
        .withColumns({"p_value_1": p_value_after(1), "p_value_2": p_value_after(2)})
        .select(
            "county_id",
            p_value_1,
            p_value_2,
            diff_order.alias("chosen_d"),
            is_stationary.eqNullSafe(True).alias("is_stationary"),
            "listed_d",
        )
    )


def stationarity_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return trend chart data: each series' values and p-value per differencing order."""
    test_results = unit_root_tests(
        _load_cases_with_diff_order(spark, input_dir), col("listed_d")
    )
    return unnest(test_results, "t", "d", "z").select(
        "county_id", "d", week_at("t"), "z", "p_value"
    )


def _load_cases_with_diff_order(spark: SparkSession, input_dir: str) -> DataFrame:
    return with_configured_diff_order(
        load_case_series(spark, input_dir), read_table(spark, input_dir, "counties")
    )
