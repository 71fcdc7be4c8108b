"""Streaming query definitions.

No query uses a watermark, because corrections must be applied however late they arrive. State
therefore grows with the number of keys.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by
from pyspark.sql.streaming import StreamingQuery

from panelcast.operators.entries import (
    CELL_KEYS,
    get_dated_entries,
    get_undated_entries,
)
from panelcast.operators.notices import aggregate_weekly_totals
from panelcast.operators.versions import deduplicate_rows
from panelcast.sources.deliveries import (
    FileSheetSource,
    TableSheetSource,
    with_row_addresses,
)
from panelcast.sources.tables import list_sheet_arrivals
from panelcast.stores.cells import CELL_SCHEMA
from panelcast.stores.forecasts import ForecastStore
from panelcast.stores.scores import ScoreStore
from panelcast.stores.sheets import SheetStore
from panelcast.streaming.landing import LandingZone

VERSIONED_CELL_SCHEMA = f"{CELL_SCHEMA}, first_y double, n_versions bigint"
TOTAL_SCHEMA = (
    "county_id bigint, week_start date, n_notices bigint, y bigint, late_cases bigint"
)


class RunningQueries(NamedTuple):
    """Started streaming queries and a callable that reads their current output."""

    queries: list[StreamingQuery]
    result: Callable[[], DataFrame]

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            pending = self.queries
            while pending:
                pending = [
                    query for query in pending if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in self.queries:
                query.stop()


def follow_sheets(landing: LandingZone) -> RunningQueries:
    """Maintain the cells of each territory's latest case sheet."""
    store = SheetStore(landing.spark, landing.output_dir)
    sheets = with_row_addresses(landing.read("count_sheets"))
    query = landing.merge_batches(
        "sheets", sheets, lambda batch_df, _: store.merge(TableSheetSource(batch_df))
    )
    return RunningQueries([query], store.cells)


def enqueue_sheet_files(landing: LandingZone, folder: str) -> None:
    """Enqueue the new sheet editions in ``folder`` for ``follow_sheet_files``.

    Call this only after uploads finish, or a partially written file may be read as a short sheet.
    """
    arrivals = list_sheet_arrivals(landing.spark, folder)
    landing.deliver("sheet_files", landing.not_landed("sheet_files", arrivals))


def follow_sheet_files(landing: LandingZone) -> RunningQueries:
    """Like ``follow_sheets``, but for plain CSV files of any size, with per-file encodings.

    The stream carries only file paths. Each micro-batch reads, in splits, only the files newer than
    the stored edition, so a file must stay in place until its batch completes.
    """
    store = SheetStore(landing.spark, landing.output_dir)

    def merge_batch(files: DataFrame, _batch_id: int) -> None:
        store.merge(FileSheetSource.listed(files))

    query = landing.merge_batches(
        "sheet_files", landing.read("sheet_files"), merge_batch
    )
    return RunningQueries([query], store.cells)


def follow_cells(landing: LandingZone) -> RunningQueries:
    """Upsert the latest and first value of every cell, and quarantine undated entries."""
    entries = landing.read("cell_entries")
    cells = (
        deduplicate_rows(get_dated_entries(entries), "entry_id")
        .groupBy(*CELL_KEYS)
        .agg(
            F.max("entry_id").alias("entry_id"),
            max_by("y", "entry_id").alias("y"),
            min_by("y", "entry_id").alias("first_y"),
            count("*").alias("n_versions"),
        )
    )
    table = landing.table("cells", VERSIONED_CELL_SCHEMA, CELL_KEYS)
    upsert_query = landing.merge_batches(
        "cells", cells, lambda batch_df, _: table.upsert(batch_df)
    )
    quarantine_query = landing.append_batches(
        "quarantine", get_undated_entries(entries)
    )
    return RunningQueries([upsert_query, quarantine_query], table.read)


def follow_notices(landing: LandingZone) -> RunningQueries:
    """Maintain running weekly totals per county."""
    table = landing.table("totals", TOTAL_SCHEMA, ["county_id", "week_start"])
    totals = aggregate_weekly_totals(landing.read("case_notices"))
    query = landing.merge_batches(
        "totals", totals, lambda batch_df, _: table.upsert(batch_df)
    )
    return RunningQueries([query], table.read)


def follow_reports(landing: LandingZone, counties: DataFrame) -> RunningQueries:
    """Refresh a county's forecast whenever a report changes its series."""
    store = ForecastStore(landing.spark, landing.output_dir)

    def merge_batch(reports: DataFrame, batch_id: int) -> None:
        store.merge(reports, counties, batch_id)

    query = landing.merge_batches(
        "forecasts", landing.read("weekly_counts"), merge_batch
    )
    return RunningQueries([query], store.forecasts.read)


def follow_forecast_errors(landing: LandingZone) -> RunningQueries:
    """Update per-team error metrics as forecasts and reports arrive, in either order.

    Both tables feed one query, so they share a checkpoint and the store has a single writer.
    """
    store = ScoreStore(landing.spark, landing.output_dir)
    forecasts = landing.read("issued_forecasts")
    reports = landing.read("weekly_counts")
    is_report = col("report_id").isNotNull()

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.merge(batch_df.filter(~is_report), batch_df.filter(is_report))

    combined = forecasts.unionByName(reports, allowMissingColumns=True)
    return RunningQueries(
        [landing.merge_batches("scores", combined, merge_batch)], store.scores.read
    )
