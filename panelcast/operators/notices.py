"""Validation and weekly aggregation of case-level notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, to_date, when

from panelcast.functions.weeks import add_weeks, week_start
from panelcast.operators.series import align_to_span, week_span, weekly_series
from panelcast.operators.versions import deduplicate_rows


def has_county_and_date() -> Column:
    """Return whether a notice has both a ``county_id`` and a ``confirmed_at`` time."""
    return col("county_id").isNotNull() & col("confirmed_at").isNotNull()


def get_invalid_notices(notices: DataFrame) -> DataFrame:
    """Return the distinct notices missing a county or confirmation time, with a ``reason``."""
    reason = concat_ws(
        ", ",
        when(col("county_id").isNull(), "no county"),
        when(col("confirmed_at").isNull(), "no confirmation time"),
    )
    return (
        notices.filter(~has_county_and_date()).distinct().withColumn("reason", reason)
    )


def get_valid_notices(notices: DataFrame) -> DataFrame:
    """Return the deduplicated valid notices, with their ``week_start`` and a ``late`` flag.

    A notice is late if it was received after the end of the week in which it was confirmed.
    """
    is_late = to_date("received_at") >= add_weeks("week_start", 1)
    cases = coalesce("cases", lit(0))
    valid_notices = (
        notices.filter(has_county_and_date())
        .withColumn("week_start", week_start("confirmed_at"))
        .select(
            "notice_id",
            "county_id",
            "week_start",
            cases.alias("cases"),
            is_late.alias("late"),
        )
    )
    return deduplicate_rows(valid_notices, "notice_id")


def aggregate_weekly_totals(notices: DataFrame) -> DataFrame:
    """Aggregate ``n_notices``, total cases ``y`` and ``late_cases`` per county and week.

    Weeks without a valid notice are omitted.
    """
    return (
        get_valid_notices(notices)
        .groupBy("county_id", "week_start")
        .agg(
            count("*").alias("n_notices"),
            F.sum("cases").alias("y"),
            F.sum(when(col("late"), col("cases")).otherwise(0)).alias("late_cases"),
        )
    )


def build_notice_series(notices: DataFrame) -> DataFrame:
    """Build each county's ``y`` and ``n_notices`` over the week range of all valid notices."""
    aggregations = {"y": "sum(cases)", "n_notices": "count(*)"}
    series = weekly_series(
        get_valid_notices(notices), ["county_id"], "week_start", **aggregations
    )
    return align_to_span(
        series,
        week_span(notices.filter(has_county_and_date()), "confirmed_at"),
        list(aggregations),
    )
