"""Loaders that build the jobs' input DataFrames from the tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from panelcast.defaults import MAX_ARIMA_ORDER
from panelcast.functions.cells import get_number_parser
from panelcast.operators import sheets
from panelcast.operators.register import (
    with_configured_differences,
    with_county_settings,
)
from panelcast.operators.reports import build_report_series
from panelcast.operators.series import with_differences
from panelcast.operators.versions import newest
from panelcast.protocol import ArimaProtocol
from panelcast.sources.deliveries import read_sheets
from panelcast.sources.tables import read_table


def load_case_series(
    spark: SparkSession, input_dir: str, only: DataFrame | None = None
) -> DataFrame:
    """Load weekly case series from the typed feed, optionally for just the counties in ``only``."""
    reports = read_table(spark, input_dir, "weekly_counts")
    return build_report_series(filter_by_keys(reports, only, "county_id"))


def load_differenced_cases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the case series and apply each county's configured differencing order."""
    counties = read_table(spark, input_dir, "counties")
    return with_configured_differences(load_case_series(spark, input_dir), counties)


def load_case_and_death_series(
    spark: SparkSession, input_dir: str, with_ids: bool = False
) -> DataFrame:
    """Load the case series together with ``deaths`` from the same reports."""
    reports = read_table(spark, input_dir, "weekly_counts")
    return build_report_series(reports, with_ids, y="cases", deaths="deaths")


def load_latest_model_settings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the latest model settings for each county."""
    return newest(
        read_table(spark, input_dir, "county_settings"), ["county_id"], "setting_id"
    )


def arima_settings(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return valid ARIMA orders (``p``, ``d``, ``q``) and invalid settings with a ``reason``."""
    validation_errors = []
    for name, max_order in zip("pdq", MAX_ARIMA_ORDER):
        validation_errors.append(when(col(name).isNull(), f"{name} is missing"))
        validation_errors.append(
            when(
                ~col(name).between(0, max_order), f"{name} is outside 0 to {max_order}"
            )
        )
    settings = (
        load_latest_model_settings(spark, input_dir)
        .filter(col("model") == "arima")
        .select("county_id", "setting_id", "arima_order.*")
        .withColumn("reason", coalesce(*validation_errors))
    )
    valid_settings = settings.filter("reason IS NULL").select(
        "county_id", "p", "d", "q"
    )
    return valid_settings, settings.filter("reason IS NOT NULL")


def load_counties_where(
    spark: SparkSession, input_dir: str, condition: str
) -> DataFrame:
    """Load the counties matching ``condition``, for use as a filter when building series."""
    return read_table(spark, input_dir, "counties").filter(condition)


def load_latest_sheets(
    spark: SparkSession, input_dir: str, *kinds: str, only: DataFrame | None = None
) -> DataFrame:
    """Load the lines of the latest sheet for each territory and kind.

    If ``only`` is given, sheets for other territories are filtered out before they are opened.
    """
    sheet_source = read_sheets(spark, input_dir).of_kinds(*kinds)
    editions = filter_by_keys(sheet_source.editions(), only, "territory_id")
    return sheet_source.open(sheets.get_latest_editions(editions))


def load_case_sheet_series(
    spark: SparkSession,
    input_dir: str,
    only: DataFrame | None = None,
    fill_value: float = 0.0,
) -> DataFrame:
    """Load cleaned series from the manually entered case sheets, differenced as configured."""
    sheet_lines = load_latest_sheets(spark, input_dir, "cases", only=only)
    series = sheets.sheet_series(sheet_lines, fill_value=fill_value, only=only)
    configured_series = with_county_settings(
        series, read_table(spark, input_dir, "counties")
    )
    return with_differences(configured_series, col("listed_d"))


def load_dated_sheets(
    spark: SparkSession, input_dir: str, only: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the lines of valid dated sheets and the invalid date labels of rejected sheets."""
    return sheets.split_by_date_validity(
        load_latest_sheets(spark, input_dir, "cases_dated", only=only)
    )


def build_dated_series(
    valid_lines: DataFrame, protocol: ArimaProtocol, only: DataFrame | None = None
) -> DataFrame:
    """Build a series per column of the valid dated sheets, using the protocol's parsing options."""
    parse_number = get_number_parser(protocol.clean_text)
    return sheets.sheet_series(valid_lines, parse_number, protocol.fill_value, only)


def filter_by_keys(df: DataFrame, only: DataFrame | None, key: str) -> DataFrame:
    """Semi-join ``df`` with ``only`` on ``key``, or return it unchanged if ``only`` is None."""
    return (
        df if only is None else df.join(only.select(key).distinct(), key, "left_semi")
    )
