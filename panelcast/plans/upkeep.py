"""Jobs that persist results and update them incrementally across runs.

Most replay a table's history through a store from ``panelcast.stores``, as a backfill would. In
production, call the store with each new batch instead.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.defaults import TEST_WEEKS
from panelcast.functions.captions import chart_title, forecast_summary, series_name
from panelcast.models import LINEAR_MODELS, Linear
from panelcast.operators.ranking import FORECAST_COLUMNS, split_forecast_array
from panelcast.operators.register import join_county_register
from panelcast.operators.selection import explode_candidates
from panelcast.operators.versions import arrived_before, split_by_arrival
from panelcast.plans.inputs import load_case_series, load_differenced_cases
from panelcast.sources.outputs import OutputDirectory, run_concurrently, materialise
from panelcast.sources.tables import read_table
from panelcast.stores.backtests import BacktestStore
from panelcast.stores.cells import CellStore
from panelcast.stores.forecasts import ForecastStore
from panelcast.stores.models import ModelStore

# Default cutoff date for the first run of ``incremental_refit``.
FIRST_RUN_DAY = date(2022, 3, 7)

# Writer options for published forecasts. The CSV options preserve quotes and whitespace in names.
VERBATIM_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
FORMAT_OPTIONS = {"parquet": {}, "csv": {"header": True, **VERBATIM_CSV_OPTIONS}}


def publish_forecasts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    models: Sequence[str] = LINEAR_MODELS,
) -> DataFrame:
    """Publish linear model forecasts and scores, with summaries and chart titles for reports.

    Writes ``parquet`` and ``csv``, each partitioned by model. Only the partitions for ``models``
    are overwritten, even if the new data is empty, and only after all of them have been staged.
    """
    unknown_models = set(models) - set(LINEAR_MODELS)
    if unknown_models or not models:
        raise ValueError(f"models must be some of {LINEAR_MODELS}, got {models}")
    model = Linear(col("model"))
    county_name = col("county_name")
    series = load_differenced_cases(spark, input_dir).filter(model.can_forecast())
    series = join_county_register(
        series, read_table(spark, input_dir, "counties"), "county_name"
    )
    candidates = explode_candidates(series, "model", sorted(set(models)))
    results = model.backtest(model.forecast(candidates))
    summary = forecast_summary(county_name, col("forecast")).alias("summary")
    title = chart_title(series_name(county_name, col("d")), "RMSE", col("rmse")).alias(
        "title"
    )
    forecasts = materialise(
        results.select(
            "county_id", "model", *split_forecast_array(), "mae", "rmse", summary, title
        )
    )

    outputs = OutputDirectory(spark, output_dir)

    def stage_partition(file_format: str, model_name: str) -> None:
        writer = forecasts.filter(col("model") == model_name).drop("model").write
        writer.save(
            outputs.staging_path(f"{file_format}/model={model_name}"),
            file_format,
            **FORMAT_OPTIONS[file_format],
        )

    run_concurrently(
        spark,
        [
            partial(stage_partition, *args)
            for args in product(FORMAT_OPTIONS, set(models))
        ],
    )
    outputs.publish()
    published = spark.read.schema(forecasts.schema).parquet(outputs.path("parquet"))
    return published.select("county_id", "model", "summary", "rmse", "title")


def resume_backtests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume an interrupted linear model backtest without recomputing or duplicating results.

    Run 1 stops once the mean model is complete, which leaves the OLS results written but not marked
    complete. Run 2 finishes the remaining work, and run 3 is a no-op.
    """
    store = BacktestStore(spark, OutputDirectory(spark, output_dir).folder)
    series = materialise(load_differenced_cases(spark, input_dir))
    models = {name: Linear(name) for name in LINEAR_MODELS}
    store.run(
        series, models, run_no=1, should_stop=lambda: "mean" in store.complete_models()
    )
    store.run(series, models, run_no=2)
    store.run(series, models, run_no=3)
    return store.scores()


def panel_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert batches of new, corrected, duplicate and late cells into a stored weekly table."""
    store = CellStore(spark, OutputDirectory(spark, output_dir).folder)
    for batch in split_by_arrival(read_table(spark, input_dir, "cell_entries")):
        store.merge(batch)
    return store.cells.read()


def incremental_refit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    day: date = FIRST_RUN_DAY,
) -> DataFrame:
    """Forecast from reports received before ``day``, then refit only the series changed later."""
    store = ForecastStore(spark, OutputDirectory(spark, output_dir).folder)
    reports = read_table(spark, input_dir, "weekly_counts")
    counties = read_table(spark, input_dir, "counties")
    store.merge(reports.filter(arrived_before(day)), counties, run_no=1)
    store.merge(reports.filter(~arrived_before(day)), counties, run_no=2)
    is_refitted = (col("run_no") == 2).alias("refitted")
    return store.forecasts.read().select(
        "county_id", "last_week", is_refitted, *FORECAST_COLUMNS
    )


def saved_model_predictions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save OLS models with the last twelve weeks held out, then predict those weeks."""
    model_dir = OutputDirectory(spark, output_dir).folder
    ModelStore(spark, model_dir).train(
        load_differenced_cases(spark, input_dir), Linear("ols"), TEST_WEEKS
    )
    return predict_with_saved_models(spark, input_dir, model_dir)


def predict_with_saved_models(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Predict the weeks after the training period using the models saved in ``output_dir``."""
    return ModelStore(spark, output_dir).predict(load_case_series(spark, input_dir))
