"""End-to-end studies of plain CSV files, using custom settings and no county register."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from panelcast.models.evaluation import ALL_MODELS, evaluate, study_tables
from panelcast.models.results import explode_forecast_steps
from panelcast.models.stationarity import order_by_test, p_value_after
from panelcast.operators.ranking import forecast_columns
from panelcast.operators.series import with_differences
from panelcast.operators.sheets import SERIES_KEYS, sheet_series
from panelcast.plans.inputs import load_latest_sheets
from panelcast.protocol import Protocol
from panelcast.sources.deliveries import read_plain_sheets
from panelcast.sources.outputs import OutputDirectory, materialise

EIGHT_WEEK_OUTLOOK = Protocol(
    fill_value=2,
    lags=6,
    test_weeks=10,
    trees=1000,
    horizon=8,
    round_feedback=False,
    ranking_step=3,
)


def study_csv_files(
    spark: SparkSession, paths: str | Sequence[str], output_dir: str, **settings
) -> DataFrame:
    """Clean, difference, backtest, forecast and rank the columns of wide Latin-1 CSV files.

    ``paths`` are files, directories or glob patterns, and ``settings`` are ``Protocol`` fields. A
    unit-root test selects each series' differencing order. Each file is ranked separately, under
    its ``territory_id`` in the ``files`` table; see ``study_tables`` for the other tables.
    Returns every model's predicted difference and unrounded level for each series and step.
    """
    protocol = Protocol(**settings)
    outputs = OutputDirectory(spark, output_dir)
    sheets = read_plain_sheets(spark, paths)
    outputs.stage("files", sheets.rows.selectExpr("territory_id", "path AS file"))
    return _run_study(sheets.open(sheets.editions()), protocol, outputs)


def csv_file_study(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Forecast eight weeks from each territory's latest case sheet, without the county register.

    Runs the ``study_csv_files`` pipeline on delivered sheets; ``settings`` override fields of
    ``EIGHT_WEEK_OUTLOOK``.
    """
    protocol = replace(EIGHT_WEEK_OUTLOOK, **settings)
    return _run_study(
        load_latest_sheets(spark, input_dir, "cases"),
        protocol,
        OutputDirectory(spark, output_dir),
    )


def _run_study(
    sheets: DataFrame, protocol: Protocol, outputs: OutputDirectory
) -> DataFrame:
    series = sheet_series(sheets, fill_value=protocol.fill_value)
    series = materialise(with_differences(series, order_by_test(p_value_after(1))))
    results = evaluate(series, ALL_MODELS, protocol, counts=False)
    ranked = outputs.write_all(**study_tables(results, protocol, "change"))["forecasts"]
    array_cols = {
        "predicted": col("change"),
        "level": array(*forecast_columns(protocol.horizon)),
    }
    return explode_forecast_steps(ranked.withColumns(array_cols), *array_cols).select(
        *SERIES_KEYS,
        "model",
        "step",
        "county_name",
        "d",
        "mae",
        "rmse",
        *array_cols,
        "place"
    )
