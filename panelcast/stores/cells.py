"""Store for the latest manually entered value per county, measure and week."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.entries import (
    CELL_KEYS,
    get_dated_entries,
    get_undated_entries,
)
from panelcast.operators.versions import filter_newer_versions, newest
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.outputs import run_concurrently
from panelcast.sources.tables import SCHEMAS

CELL_SCHEMA = (
    "county_id bigint, measure string, week_start date, entry_id bigint, y double"
)


class CellStore:
    """Stores the latest entry per key in ``cells`` and undated entries in ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.cells = KeyedTable(spark, f"{folder}/cells", CELL_SCHEMA, CELL_KEYS)
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", SCHEMAS["cell_entries"], ["entry_id"]
        )

    def merge(self, entries: DataFrame) -> None:
        latest = newest(get_dated_entries(entries), CELL_KEYS, "entry_id")
        existing = self.cells.read(only=entries)
        updates = filter_newer_versions(latest, existing, CELL_KEYS, "entry_id")
        undated = get_undated_entries(entries)
        new_undated = undated.join(
            self.quarantine.read(only=undated), "entry_id", "left_anti"
        )
        writes = [
            lambda: self.cells.upsert(updates),
            lambda: self.quarantine.upsert(new_undated),
        ]
        run_concurrently(entries.sparkSession, writes)
