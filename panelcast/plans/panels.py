"""Jobs that build gap-filled weekly series and audit their data quality before modelling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    lit,
    rank,
    row_number,
    when,
)

from panelcast.defaults import LAGS, TEST_WEEKS
from panelcast.functions.weeks import week_start, weeks_between
from panelcast.operators.columns import with_columns, unnest
from panelcast.operators.notices import build_notice_series, get_invalid_notices
from panelcast.operators.partitioning import SORTED_TASK_BYTES, task_count
from panelcast.operators.register import with_configured_diff_order
from panelcast.operators.series import length, week_at
from panelcast.operators.versions import preaggregate_duplicates
from panelcast.plans.inputs import load_case_and_death_series
from panelcast.sources.outputs import OutputDirectory
from panelcast.sources.tables import read_table


def weekly_panel(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a gap-filled weekly series per county from revised, duplicate and late reports.

    Weeks without a report have zero counts and a null ``report_id``. Writes ``series``.
    """
    series = load_case_and_death_series(spark, input_dir, with_ids=True).withColumn(
        "n_weeks", length()
    )
    panel = unnest(series, "t", 0, "y", "deaths", "report_id")
    panel = panel.select(
        "county_id", week_at("t"), "t", "n_weeks", "y", "deaths", "report_id"
    )
    return OutputDirectory(spark, output_dir).write("series", panel)


def notices_to_panel(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate case-level notices into equal-length, zero-filled weekly series per county.

    Writes ``series``. Notices missing a county or timestamp are written to ``quarantine``.
    """
    notices = read_table(spark, input_dir, "case_notices")
    panel = unnest(build_notice_series(notices), "t", 0, "n_notices", "y")
    panel = panel.select("county_id", week_at("t"), "t", "n_notices", "y")
    outputs = OutputDirectory(spark, output_dir)
    return outputs.write_all(series=panel, quarantine=get_invalid_notices(notices))[
        "series"
    ]


def series_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit each series for gaps, revisions, imputed zeros, constant values and short history."""
    reports = _flag_report_versions(read_table(spark, input_dir, "weekly_counts"))
    is_latest = col("stands")
    first_week = F.min("week_start")
    last_week = F.max("week_start")
    y = when(is_latest, coalesce("cases", lit(0)))
    n_weeks = weeks_between(first_week, last_week) + 1
    n_missing = n_weeks - count_if(is_latest)
    audit = reports.groupBy("county_id").agg(
        first_week.alias("first_week"),
        last_week.alias("last_week"),
        n_weeks.alias("n_weeks"),
        F.sum("n_repeats").alias("n_repeats"),
        count_if("is_runner_up").cast("int").alias("revised_weeks"),
        n_missing.cast("int").alias("missing_weeks"),
        count_if(is_latest & col("cases").isNull()).cast("int").alias("blank_weeks"),
        count_if(y < 0).cast("int").alias("negative_weeks"),
        ((F.min(y) == F.max(y)) & ((n_missing == 0) | (F.max(y) == 0))).alias(
            "is_constant"
        ),
    )
    n_examples = col("n_weeks") - col("listed_d") - LAGS
    readiness = when(n_examples > TEST_WEEKS, "ready").when(
        n_examples > 0, "forecast_only"
    )
    audit_with_diff_order = with_configured_diff_order(
        audit, read_table(spark, input_dir, "counties")
    )
    return audit_with_diff_order.withColumn(
        "readiness", readiness.otherwise("too_short")
    ).drop("listed_d")


def _flag_report_versions(raw_reports: DataFrame) -> DataFrame:
    """Flag the latest and previous report per county and week, and count duplicates.

    ``stands`` marks the latest report and ``is_runner_up`` the one it superseded.

    Most weeks have a single report, so aggregating by report or week would hold a task's entire
    input in memory. Instead, rows are shuffled once into enough partitions to keep each sort small.
    """
    week = week_start("week_date").alias("week_start")
    reports = preaggregate_duplicates(
        raw_reports.select("county_id", week, "report_id", "cases")
    )
    # Partition by county and year so that weeks are partially aggregated before the next shuffle.
    repartitioned = with_columns(reports, year="year(week_start)").repartition(
        task_count(raw_reports, SORTED_TASK_BYTES), "county_id", "year"
    )
    week_window = Window.partitionBy("county_id", "year", "week_start")
    latest_first = week_window.orderBy(desc("report_id"), "cases")
    rank_exprs = {
        "row_no": row_number(),
        "first_copy": rank(),
        "report_no": dense_rank(),
    }
    return with_columns(
        repartitioned.withColumns(
            {name: expr.over(latest_first) for name, expr in rank_exprs.items()}
        ),
        stands="row_no = 1",
        is_runner_up="report_no = 2 AND row_no = first_copy",
        n_repeats="n_copies - int(row_no = first_copy)",
        cases="if(report_id IS NULL, NULL, cases)",
    )
