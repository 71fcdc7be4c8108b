"""Splittable reader for numbered CSV lines, with support for line breaks in quoted fields.

A task that starts in the middle of a file cannot know whether it is inside quotes, so it records
each physical line's ending quote state for both possible starting states. These transitions are
composed, first within each split and then across the splits of a file, to resolve the actual
starting state of every line. Line numbers are derived from per-split counts in the same way. Only
this metadata is sorted, never the text.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    expr,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from panelcast.functions import csv_text
from panelcast.operators.columns import with_columns, with_column_once
from panelcast.operators.partitioning import with_prefix_sum
from panelcast.sources import folders
from panelcast.sources.outputs import materialise

# Supported encodings: a line feed is a single byte that never occurs within another character.
LATIN_1, UTF_8 = "ISO-8859-1", "UTF-8"
ENCODINGS = (LATIN_1, UTF_8, "US-ASCII")


def read_csv_lines(spark: SparkSession, encodings: Mapping[str, str]) -> DataFrame:
    """Return ``file``, zero-based ``line_no`` and ``line`` for a mapping of file URI to encoding.

    Splitting matches ``csv_text.split_lines``: lines end in LF or CRLF outside quotes, empty lines
    are skipped, and an unclosed quote is treated as literal text. The result is materialised, so
    queries for only the headers or line numbers can skip the remaining data.
    """
    if unsupported := {
        name for name in encodings.values() if name.upper() not in ENCODINGS
    }:
        raise ValueError(
            f"Files must be in one of {ENCODINGS}, got {sorted(unsupported)}"
        )
    scans = [
        _read_physical_lines(
            spark, [file for file in encodings if encodings[file] == name], name
        )
        for name in sorted(set(encodings.values())) or [LATIN_1]
    ]
    # Positions depend on the scan's physical plan, so materialise them to keep them stable.
    annotated = _with_quote_transitions(reduce(DataFrame.union, scans))
    physical_lines = materialise(annotated, large_rows=True)
    line_numbers = materialise(_line_numbers(physical_lines.drop("text")))
    numbered = physical_lines.select("file", "split", "position", "text").join(
        line_numbers, "position"
    )

    sorted_text = sort_array(collect_list(struct("split", "position", "text")))["text"]
    multiline_groups = numbered.filter("NOT is_whole").groupBy("file", "line_no")
    single_lines = numbered.filter("is_whole").select("file", "line_no", "text")
    lines = single_lines.union(multiline_groups.agg(array_join(sorted_text, "\n")))
    line_expr = r"if(endswith(text, '\r'), left(text, length(text) - 1), text) AS line"
    return materialise(lines.selectExpr("file", "line_no", line_expr), large_rows=True)


def _read_physical_lines(
    spark: SparkSession, files: list[str], encoding: str
) -> DataFrame:
    with folders.listing_in_bulk(spark):
        scan = spark.read.text(
            [folders.escape_glob(file) for file in files], lineSep="\n"
        )
    # The text reader preserves the raw bytes, so they can be decoded with the file's encoding.
    text = decode(col("value").cast("binary"), encoding)
    metadata_cols = "_metadata.file_path AS file", "_metadata.file_block_start AS split"
    return with_column_once(
        scan.selectExpr(*metadata_cols, "value"), "text", text
    ).drop("value")


def _with_quote_transitions(physical_lines: DataFrame) -> DataFrame:
    """Flag if a line ends inside quotes when starting outside (``opens``) or inside (``stays``)."""
    text = col("text")
    return with_columns(
        physical_lines,
        position=monotonically_increasing_id(),
        opens=csv_text.ends_inside_quotes(text),
        stays=csv_text.ends_inside_quotes(concat(lit('"'), text)),
        can_close=csv_text.has_unpaired_quote(text),
        is_blank=text.isin("", "\r"),
    )


def _line_numbers(notes: DataFrame) -> DataFrame:
    """Map physical lines to a logical ``line_no``. ``is_whole`` marks single-line records."""
    split_window = Window.partitionBy("file", "split").orderBy("position")
    lines = with_columns(
        _accumulate_quote_transitions(notes, split_window),
        spot="struct(split, position)",
    )
    splits = lines.groupBy("file", "split").agg(
        max_by("opens", "position").alias("opens"),
        max_by("stays", "position").alias("stays"),
        F.max(when(col("can_close"), col("spot"))).alias("last_closer"),
    )
    file_window = Window.partitionBy("file")
    start_states = _accumulate_quote_transitions(
        splits, file_window.orderBy("split")
    ).select(
        "file",
        "split",
        lag("opens", default=False)
        .over(file_window.orderBy("split"))
        .alias("entered_inside"),
        F.max("last_closer").over(file_window).alias("last_closer"),
    )
    joined = lines.join(start_states, ["file", "split"])
    lines = with_columns(joined, inside="if(entered_inside, stays, opens)")
    starts_in_quotes = coalesce(lag("inside").over(split_window), "entered_inside")
    # An opening quote with no later closing quote does not merge lines.
    is_continuation = starts_in_quotes & expr("spot <= last_closer")
    lines = with_columns(
        lines, starts=~is_continuation, ends="NOT (inside AND spot < last_closer)"
    )
    lines = lines.filter("NOT (starts AND is_blank)")
    numbered = with_prefix_sum(
        lines, "line_no", col("ends").cast("int"), ["file"], "split", ["position"]
    )
    return numbered.selectExpr(
        "position", "int(line_no) AS line_no", "starts AND ends AS is_whole"
    )


def _accumulate_quote_transitions(notes: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace ``opens`` and ``stays`` with their cumulative values up to and including each row.

    A row sets the quote state if both flags are equal, toggles it if only ``opens`` is true, and
    otherwise leaves it unchanged. The result is therefore the last state set (or the initial
    state), inverted if an odd number of toggles followed.
    """
    toggle_count = count_if(expr("opens AND NOT stays")).over(window)
    with_parity = notes.withColumn("swapped", toggle_count % 2 == 1)
    anchor_state = when(col("opens") == col("stays"), col("opens") != col("swapped"))
    anchored = with_parity.withColumn(
        "anchor", last(anchor_state, ignorenulls=True).over(window)
    )
    base_states = {
        "opens": "coalesce(anchor, false)",
        "stays": "coalesce(anchor, true)",
    }
    return with_columns(
        anchored, **{name: f"{state} <> swapped" for name, state in base_states.items()}
    )
