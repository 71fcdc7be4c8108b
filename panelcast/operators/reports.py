"""The weekly report feed. Each week uses its report with the highest id; reports are not summed."""

from pyspark.sql import Column, DataFrame

from panelcast.functions import arrays
from panelcast.functions.weeks import weeks_between
from panelcast.operators.columns import with_columns, with_column_once
from panelcast.operators.series import weekly_series

HISTORY_SCHEMA = (
    "county_id bigint, first_week date, y array<bigint>, report_id array<bigint>,"
    " series_changed boolean"
)


def build_report_series(
    reports: DataFrame, with_ids: bool = False, **measures: str
) -> DataFrame:
    """Build each county's series from its latest reports, filling nulls and missing weeks with 0.

    ``measures`` maps output array names to source columns, by default ``y="cases"``. ``with_ids``
    adds the array ``report_id``, which is null in weeks without a report.
    """
    measures = measures or {"y": "cases"}
    value_aggs = {
        name: f"max_by({column}, report_id)" for name, column in measures.items()
    }
    id_aggs = {"report_id": "max(report_id)"} if with_ids else {}
    return weekly_series(
        reports,
        ["county_id"],
        "week_date",
        nullable=list(id_aggs),
        **value_aggs,
        **id_aggs,
    )


def build_series_with_holdout(reports: DataFrame, is_known: Column) -> DataFrame:
    """Build each county's ``y`` from reports matching ``is_known``, and the holdout ``later``.

    ``later`` holds the counts of all weeks after the end of ``y``. Both arrays come from a single
    aggregation over the reports. Counties without a known report are dropped.
    """
    series = weekly_series(
        reports.withColumn("known", is_known),
        ["county_id"],
        "week_date",
        nullable=["y"],
        y="max_by(coalesce(cases, 0), if(known, report_id, NULL))",
        later="max_by(cases, report_id)",
    )
    known_weeks = (
        "array_compact(transform(y, (count, t) -> if(count IS NULL, NULL, t)))"
    )
    known_series = with_column_once(series, "known_weeks", known_weeks).filter(
        "array_size(known_weeks) > 0"
    )
    start = "known_weeks[0]"
    end = arrays.last_element("known_weeks")
    return with_columns(
        known_series,
        first_week=f"date_add(first_week, 7 * {start})",
        y=f"transform(slice(y, {start} + 1, {end} - {start} + 1), count -> coalesce(count, 0))",
        later=arrays.drop_first("later", f"{end} + 1"),
    ).drop("known_weeks")


def merge_histories(stored_histories: DataFrame, reports: DataFrame) -> DataFrame:
    """Merge ``reports`` into the stored histories and return the ``HISTORY_SCHEMA`` rows to upsert.

    A county is returned only if one of ``reports`` becomes the latest for its week. Histories store
    each week's report id, so that a late-arriving older report is ignored. ``series_changed`` is
    false where the new reports only repeat the stored values.
    """
    new = _alias_join_side(build_report_series(reports, with_ids=True), "new")
    old = _alias_join_side(stored_histories, "old")
    joined = with_columns(
        new.join(old, "county_id", "left"), first_week="least(new_week, old_week)"
    )
    joined = with_columns(
        joined,
        new_start=weeks_between("first_week", "new_week"),
        old_start=weeks_between("first_week", "old_week"),
    )
    num_weeks = "greatest(new_start + array_size(new_y), old_start + array_size(old_y))"
    new_id = "get(new_ids, t - new_start)"
    old_id = "get(old_ids, t - old_start)"
    latest_ids = (
        f"transform(sequence(0, {num_weeks} - 1), t -> greatest({new_id}, {old_id}))"
    )
    latest_count = f"if(id = {new_id}, new_y[t - new_start], coalesce(get(old_y, t - old_start), 0))"

    merged = with_column_once(joined, "report_id", latest_ids).filter(
        "report_id IS DISTINCT FROM old_ids"
    )
    merged = with_columns(merged, y=f"transform(report_id, (id, t) -> {latest_count})")
    series_changed = "y IS DISTINCT FROM old_y AS series_changed"
    return merged.selectExpr(
        "county_id", "first_week", "y", "report_id", series_changed
    )


def _alias_join_side(histories: DataFrame, prefix: str) -> DataFrame:
    aliased_cols = (
        f"first_week AS {prefix}_week",
        f"y AS {prefix}_y",
        f"report_id AS {prefix}_ids",
    )
    return histories.selectExpr("county_id", *aliased_cols)
