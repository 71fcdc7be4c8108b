"""Joining the county register and analyst-configured settings to series.

The register grows with the data, so it has no broadcast hint: Spark broadcasts it only while its
size is below the session's threshold. Series need not be in the register.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr, when

from panelcast.operators.series import with_differences


def with_configured_diff_order(df: DataFrame, counties: DataFrame) -> DataFrame:
    """Add ``listed_d``: 2 for counties configured for second-order differencing, otherwise 1."""
    second_order_counties = counties.filter("diff_order = 2").select(
        "county_id", "diff_order"
    )
    joined = df.join(second_order_counties, "county_id", "left")
    return joined.withColumn("listed_d", expr("coalesce(diff_order, 1)")).drop(
        "diff_order"
    )


def with_configured_differences(series: DataFrame, counties: DataFrame) -> DataFrame:
    """Difference each county's series using its configured differencing order."""
    return with_differences(
        with_configured_diff_order(series, counties), col("listed_d")
    )


def with_county_settings(series: DataFrame, counties: DataFrame) -> DataFrame:
    """Add ``listed_d``, ``tune_lags`` and ``tune_order`` to sheet series, matched by exact name."""
    is_second_order = col("diff_order") == 2
    join_keys = ["territory_id", "county_name"]
    county_settings = (
        counties.filter(is_second_order | col("tune_lags") | col("tune_order"))
        .groupBy(*join_keys)
        .agg(
            bool_or(is_second_order).alias("twice"),
            bool_or("tune_lags").alias("tune_lags"),
            bool_or("tune_order").alias("tune_order"),
        )
    )
    diff_order = when(col("twice"), 2).otherwise(1)
    return (
        series.join(county_settings, join_keys, "left")
        .withColumn("listed_d", diff_order)
        .drop("twice")
    )


def join_county_register(
    df: DataFrame, counties: DataFrame, *columns: str
) -> DataFrame:
    """Inner-join the register to add its ``columns``, dropping rows of unregistered counties."""
    return df.join(counties.select("county_id", *columns), "county_id")
