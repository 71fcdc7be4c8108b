"""End-to-end jobs that turn event-level health or business data into forecasts and scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.functions.numbers import finite_or_null
from panelcast.models import Linear
from panelcast.operators.notices import build_notice_series
from panelcast.operators.ranking import (
    FORECAST_COLUMNS,
    split_forecast_array,
    order_by_step,
    top,
)
from panelcast.operators.register import (
    join_county_register,
    with_configured_differences,
)
from panelcast.operators.series import (
    align_to_span,
    length,
    week_span,
    weekly_series,
    with_differences,
)
from panelcast.sources.outputs import OutputDirectory
from panelcast.sources.tables import read_table


def notices_outlook(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top three counties per territory by forecast cases two weeks ahead.

    Fits OLS to series built from case-level notices. Writes ``forecasts`` and ``top_three``.
    """
    counties = read_table(spark, input_dir, "counties")
    model = Linear("ols")
    series = build_notice_series(read_table(spark, input_dir, "case_notices"))
    series = join_county_register(series, counties, "territory_id", "county_name")
    series = with_configured_differences(series, counties)
    forecasts = model.forecast(series.filter(model.can_forecast()))

    outputs = OutputDirectory(spark, output_dir)
    forecasts = forecasts.select(
        "territory_id", "county_id", "county_name", "d", *split_forecast_array()
    )
    forecasts = outputs.stage("forecasts", forecasts)
    top_counties = top(forecasts, ["territory_id"], order_by_step("d", "county_id"))
    top_counties = top_counties.select(
        "territory_id", "place", "county_id", "county_name", *FORECAST_COLUMNS
    )
    return outputs.write("top_three", top_counties)


def nation_orders_outlook(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top three nations by the mean baseline's order forecast two weeks ahead.

    Partial weeks at the start and end of the order history are excluded.
    """
    orders = read_table(spark, input_dir, "orders")
    customers = read_table(spark, input_dir, "customer")
    nations = read_table(spark, input_dir, "nation")
    # Both sides of this join are plain scans, so AQE can split partitions skewed by a customer key.
    customer_orders = orders.join(customers, col("o_custkey") == col("c_custkey"))
    series = weekly_series(
        customer_orders, ["c_nationkey"], "o_orderdate", y="count(*)"
    )
    series = nations.join(series, col("n_nationkey") == col("c_nationkey"), "left")
    series = align_to_span(series, week_span(orders, "o_orderdate", whole_weeks=True))

    model = Linear("mean")
    forecasts = model.forecast(with_differences(series, 1).filter(model.can_forecast()))
    top_nations = top(
        forecasts.select("*", *split_forecast_array()), [], order_by_step("n_nationkey")
    )
    return top_nations.selectExpr(
        "place", "n_name", "intercept AS drift", *FORECAST_COLUMNS
    )


def supplier_quantity_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest OLS against the mean baseline on weekly shipped quantity per supplier."""
    has_required_fields = col("l_suppkey").isNotNull() & col("l_shipdate").isNotNull()
    line_items = read_table(spark, input_dir, "lineitem").filter(has_required_fields)
    cleaned_items = line_items.withColumn(
        "l_quantity", finite_or_null(col("l_quantity"))
    )
    series = weekly_series(
        cleaned_items, ["l_suppkey"], "l_shipdate", y="sum(l_quantity)"
    )
    series = with_differences(
        align_to_span(series, week_span(line_items, "l_shipdate")), 1
    )

    series = series.filter(Linear("mean").can_backtest())
    for model_name in ("mean", "ols"):
        series = (
            Linear(model_name)
            .backtest(series)
            .withColumnRenamed("rmse", f"rmse_{model_name}")
        )
    return series.select(
        "l_suppkey", length().alias("n_weeks"), "rmse_mean", "rmse_ols"
    )
