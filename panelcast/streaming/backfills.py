"""Backfill jobs that replay stored tables through the streaming queries in arrival order."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.partitioning import task_count
from panelcast.sources.outputs import OutputDirectory, run_concurrently
from panelcast.sources.tables import has_sheet_files, read_table
from panelcast.streaming import streams
from panelcast.streaming.landing import LandingZone


def stream_sheet_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the case sheets, storing the series from each territory's latest edition.

    Plain CSV files are streamed by path and read in place, in splits, so they are never copied.
    """
    if has_sheet_files(spark, input_dir):
        return _replay_in_batches(
            spark, input_dir, output_dir, streams.follow_sheet_files, "sheet_files"
        )
    return _replay_in_batches(
        spark, input_dir, output_dir, streams.follow_sheets, "count_sheets"
    )


def stream_cell_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the cell entries, upserting the latest value per county, measure and week."""
    return _replay_in_batches(
        spark, input_dir, output_dir, streams.follow_cells, "cell_entries"
    )


def stream_weekly_notices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate streamed notices into weekly totals per county, with a count of late cases."""
    return _replay_in_batches(
        spark, input_dir, output_dir, streams.follow_notices, "case_notices"
    )


def stream_forecast_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the weekly reports, refreshing a county's forecast whenever its series changes."""
    start_queries = partial(
        streams.follow_reports, counties=read_table(spark, input_dir, "counties")
    )
    return _replay_in_batches(
        spark, input_dir, output_dir, start_queries, "weekly_counts"
    ).drop("run_no")


def stream_forecast_errors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream issued forecasts and weekly reports, updating each team's error metrics."""
    tables = ("issued_forecasts", "weekly_counts")
    return _replay_in_batches(
        spark, input_dir, output_dir, streams.follow_forecast_errors, *tables
    )


def _replay_in_batches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    start_queries: Callable[[LandingZone], streams.RunningQueries],
    *tables: str,
) -> DataFrame:
    """Land the tables one batch at a time, resuming the stream from its checkpoint after each.

    Rows landed by a previous run are skipped. The reports' ``note`` column is dropped because no
    stream reads it.
    """
    outputs = OutputDirectory(spark, output_dir)
    source_dfs = [read_table(spark, input_dir, table).drop("note") for table in tables]
    partitions = max(map(task_count, source_dfs))
    landing = LandingZone(
        spark, outputs.path("landing"), outputs.folder, partitions=partitions
    )
    staged_paths = run_concurrently(
        spark, [partial(landing.stage, *pair) for pair in zip(tables, source_dfs)]
    )
    for batch_paths in zip(*staged_paths):
        for table, batch_path in zip(tables, batch_paths):
            landing.release(table, batch_path)
        queries = start_queries(landing)
        queries.wait()
    return queries.result()
