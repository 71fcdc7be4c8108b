"""Jobs that clean and audit manually entered cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from panelcast.functions.cells import PARSE_OUTCOMES
from panelcast.functions.weeks import parse_date_label, week_start
from panelcast.operators.entries import classify_cells, get_undated_entries
from panelcast.sources.outputs import OutputDirectory
from panelcast.sources.tables import read_table


def clean_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each cell as a number, with ``outcome`` giving the reason for any default to 0."""
    entries = (
        read_table(spark, input_dir, "cell_entries")
        .select("entry_id", "cell")
        .distinct()
    )
    return classify_cells(entries).select("entry_id", "cleaned", "outcome", "y")


def cell_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize parse outcomes and values recovered by cleaning, per county and measure.

    A value is ``rescued`` if it only parses after separators and withheld markers are removed.
    """
    entries = read_table(spark, input_dir, "cell_entries")
    entries = entries.select("entry_id", "county_id", "measure", "cell").distinct()
    return (
        classify_cells(entries)
        .groupBy("county_id", "measure")
        .agg(
            count("*").alias("n_entries"),
            *(
                count_if(col("outcome") == outcome).alias(f"n_{outcome}")
                for outcome in PARSE_OUTCOMES
            ),
            count_if("rescued").alias("n_rescued"),
            F.sum("y").alias("total"),
            F.sum(when(col("rescued"), col("y")).otherwise(0.0)).alias("total_rescued"),
        )
    )


def parse_week_labels(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each entry's day-first label into a date and its week start.

    Entries whose label is not a valid date are written unchanged to ``quarantine``.
    """
    entries = read_table(spark, input_dir, "cell_entries")
    OutputDirectory(spark, output_dir).write("quarantine", get_undated_entries(entries))
    return (
        entries.select(
            "entry_id", parse_date_label(col("week_label")).alias("label_date")
        )
        .distinct()
        .select(
            "entry_id",
            col("label_date").isNotNull().alias("is_valid"),
            "label_date",
            week_start("label_date").alias("week_start"),
        )
    )
