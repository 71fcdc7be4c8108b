"""Resumable backtests of multiple models."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelcast.models.lagged import LagModel
from panelcast.sources import folders

SCORE_SCHEMA = "county_id bigint, model string, mae double, rmse double, run_no int"
COMPLETION_MARKER = "_COMPLETE"


class BacktestStore:
    """Stores scores in one directory per model, visible only once it has a completion marker."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = f"{folder}/scores"

    def run(
        self,
        series: DataFrame,
        models: Mapping[str, LagModel],
        run_no: int,
        should_stop: Callable[[], bool] = lambda: False,
    ) -> None:
        """Backtest the models in order, skipping those that are already complete.

        ``should_stop`` is checked before each model is marked complete, so a run that has been
        cancelled or has timed out publishes nothing further.
        """
        completed = self.complete_models()
        for name, model in models.items():
            if name in completed:
                continue
            results = model.backtest(series.filter(model.can_backtest()))
            metadata_cols = lit(name).alias("model"), lit(run_no).alias("run_no")
            scores = results.select("county_id", "mae", "rmse", *metadata_cols)
            scores.write.mode("overwrite").parquet(f"{self.folder}/{name}")
            if should_stop():
                return
            folders.mark(self.spark, f"{self.folder}/{name}/{COMPLETION_MARKER}")

    def complete_models(self) -> list[str]:
        markers = folders.glob_paths(self.spark, f"{self.folder}/*/{COMPLETION_MARKER}")
        return [marker.split("/")[-2] for marker in markers]

    def scores(self) -> DataFrame:
        paths = [f"{self.folder}/{name}" for name in self.complete_models()]
        return self.spark.read.schema(SCORE_SCHEMA).parquet(*paths)
