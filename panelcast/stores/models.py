"""Linear models that are trained once and applied to newer weeks without refitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.models import Linear
from panelcast.operators.columns import with_columns
from panelcast.operators.examples import explode_positions
from panelcast.operators.series import (
    last_week,
    week_at,
    with_differences,
    drop_last_weeks,
)
from panelcast.sources.keyed_table import KeyedTable

MODEL_SCHEMA = (
    "county_id bigint, d int, trained_to date, intercept double, slopes array<double>"
)


class ModelStore:
    """Stores each county's coefficients, differencing order and last training week."""

    def __init__(self, spark: SparkSession, folder: str):
        self.models = KeyedTable(spark, f"{folder}/models", MODEL_SCHEMA, ["county_id"])

    def train(self, series: DataFrame, model: Linear, hold_out: int = 0) -> None:
        """Fit on all but the last ``hold_out`` weeks and overwrite the stored models."""
        fits = model.fit(
            drop_last_weeks(series.filter(model.n_examples() > hold_out), hold_out)
        )
        self.models.replace(
            fits.select(
                "county_id", "d", last_week("trained_to"), "intercept", "slopes"
            )
        )

    def predict(self, series: DataFrame) -> DataFrame:
        """Predict each week after training from actual lags, with the stored differencing order."""
        joined = series.select("county_id", "first_week", "y").join(
            self.models.read(), "county_id"
        )
        n_lags = "array_size(slopes)"
        next_week_index = "int(datediff(trained_to, first_week) / 7) + 1"
        predictions = with_columns(
            explode_positions(
                with_differences(joined, col("d")),
                f"greatest({next_week_index}, d + {n_lags})",
            ),
            actual="z[t - d]",
            predicted=Linear.predict(f"slice(z, t - d - {n_lags} + 1, {n_lags})"),
        )
        return predictions.select(
            "county_id", week_at("t"), "trained_to", "actual", "predicted"
        )
