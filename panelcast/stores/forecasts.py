"""Least-squares forecasts, updated incrementally from the weekly feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelcast.models import Linear
from panelcast.operators.ranking import FORECAST_COLUMNS, split_forecast_array
from panelcast.operators.register import with_configured_differences
from panelcast.operators.reports import HISTORY_SCHEMA, merge_histories
from panelcast.operators.series import last_week, length
from panelcast.sources.keyed_table import KeyedTable

FORECAST_SCHEMA = (
    "county_id bigint, last_week date, n_weeks int, run_no bigint, "
    + ", ".join(f"{name} bigint" for name in FORECAST_COLUMNS)
)


class ForecastStore:
    """Stores each county's ``series`` and ``forecasts``, with the ``run_no`` of the latest fit."""

    def __init__(self, spark: SparkSession, folder: str):
        self.series = KeyedTable(
            spark, f"{folder}/series", HISTORY_SCHEMA, ["county_id"]
        )
        self.forecasts = KeyedTable(
            spark, f"{folder}/forecasts", FORECAST_SCHEMA, ["county_id"]
        )

    def merge(self, reports: DataFrame, counties: DataFrame, run_no: int) -> None:
        """Merge new, revised and late reports, and refit only the counties whose series changed."""
        existing = self.series.read(only=reports)
        histories = self.series.stage(merge_histories(existing, reports))
        if histories is None:
            return
        model = Linear("ols")
        changed_series = with_configured_differences(
            histories.filter("series_changed"), counties
        )
        forecasts = model.forecast(changed_series.filter(model.can_forecast())).select(
            "county_id",
            last_week(),
            length().alias("n_weeks"),
            lit(run_no).cast("bigint").alias("run_no"),
            *split_forecast_array(),
        )
        # Commit the series last, so a retry after a failure detects the same counties as changed.
        self.forecasts.upsert(forecasts)
        self.series.commit()
