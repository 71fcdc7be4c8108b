"""Jobs that fit one model per county and return its coefficients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_prepend, col, get, posexplode, reverse, when

from panelcast.models import Arima, Linear
from panelcast.models.results import NO_OPTIMUM_REASON
from panelcast.operators.series import length
from panelcast.plans.inputs import (
    arima_settings,
    load_case_series,
    load_differenced_cases,
)
from panelcast.sources.outputs import OutputDirectory

TOO_FEW_WEEKS = "too few weeks"


def fit_ols(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit OLS on eight lagged differences; term 0 is the intercept and term k is lag k."""
    return _fit_coefficients(load_differenced_cases(spark, input_dir), Linear("ols"))


def fit_lasso(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit Lasso on eight lagged differences; term 0 is the intercept and term k is lag k."""
    return _fit_coefficients(load_differenced_cases(spark, input_dir), Linear("lasso"))


def fit_arima(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit ARIMA(2,2,0) to every county by exact maximum likelihood and predict the next week."""
    model = Arima()
    return model.fit(load_case_series(spark, input_dir).filter(model.can_fit())).select(
        "county_id",
        (length() - model.d).alias("n_obs"),
        get("ar", 0).alias("ar_1"),
        get("ar", 1).alias("ar_2"),
        "sigma2",
        "next_level",
    )


def fit_arima_configured(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit ARIMA with each county's configured order and predict the next week.

    Writes ``fits``, plus ``rejected_settings`` and ``failed_fits`` with a reason for each row.
    """
    orders, rejected = arima_settings(spark, input_dir)
    model = Arima(col("p"), col("d"), col("q"))
    series = model.dealt(
        orders.join(load_case_series(spark, input_dir, orders), "county_id", "left")
    )
    reason = when(~Arima.can_fit().eqNullSafe(True), TOO_FEW_WEEKS)
    reason = reason.when(col("next_level").isNull(), NO_OPTIMUM_REASON)
    fits = (
        model.fit(series)
        .withColumn("reason", reason)
        .select(
            *orders.columns, "mu", "ar", "ma", "log_likelihood", "next_level", "reason"
        )
    )

    outputs = OutputDirectory(spark, output_dir)
    failed_fits = (
        outputs.stage("fits", fits)
        .dropna(subset="reason")
        .select(*orders.columns, "reason")
    )
    fits = outputs.write_all(rejected_settings=rejected, failed_fits=failed_fits)[
        "fits"
    ]
    return fits.filter(~col("reason").eqNullSafe(TOO_FEW_WEEKS)).drop("reason")


def _fit_coefficients(series: DataFrame, model: Linear) -> DataFrame:
    estimates = array_prepend(reverse("slopes"), col("intercept"))
    return (
        model.fit(series.filter(model.can_forecast()))
        .select("*", posexplode(estimates).alias("term", "estimate"))
        .select(
            "county_id", "term", "d", model.n_examples().alias("n_train"), "estimate"
        )
    )
