"""Store for each territory's case series, taken from its latest sheet edition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.operators.sheets import get_latest_editions, explode_sheet_cells
from panelcast.operators.versions import filter_newer_versions
from panelcast.sources.deliveries import SheetSource
from panelcast.sources.keyed_table import KeyedTable

CELL_COLUMNS = ("territory_id", "column_no", "t", "sheet_id", "county_name", "y")
CELL_SCHEMA = "territory_id bigint, column_no int, t int, sheet_id bigint, county_name string, y double"


class SheetStore:
    """Overwrites all of a territory's cells whenever a newer case sheet arrives.

    Each territory also has one marker row with a null ``t``. It records the current edition, even
    an empty one, so that a late-arriving older sheet cannot overwrite it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/cells", CELL_SCHEMA, ["territory_id"])

    def merge(self, source: SheetSource) -> None:
        sheets = source.of_kinds("cases")
        stored_editions = self.table.read(only=sheets.editions()).filter(
            col("t").isNull()
        )
        latest_editions = get_latest_editions(sheets.editions())
        newer_editions = filter_newer_versions(
            latest_editions, stored_editions, ["territory_id"], "sheet_id"
        )
        cells = explode_sheet_cells(sheets.open(newer_editions)).select(*CELL_COLUMNS)
        marker_rows = newer_editions.select("territory_id", "sheet_id")
        self.table.upsert(cells.unionByName(marker_rows, allowMissingColumns=True))

    def cells(self) -> DataFrame:
        return self.table.read().filter(col("t").isNotNull())
