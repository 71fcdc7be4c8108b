"""Test that reading CSV files in splits and tiles gives the same results as reading them whole."""

import gzip
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, length, struct, to_json, transform

from panelcast.functions import csv_text
from panelcast.jobs import JOBS
from panelcast.operators import sheets
from panelcast.plans.inputs import load_latest_sheets
from panelcast.sources import csv_lines, deliveries
from panelcast.sources.csv_lines import LATIN_1, read_csv_lines
from tests.awkward import make_edge_case_tables, sheet
from tests.plain import EXPECTED
from tests.plain.expectations import assert_same_rows, collect_rows
from tests.plain.tables import InputTables
from tests.test_text import (
    evaluate_expression,
    reference_parse_csv,
    make_corrupted_texts,
)


@pytest.fixture
def session(spark):
    """Return a factory for sessions that read files in splits of the given number of bytes."""

    def make_session(split_bytes):
        new_session = spark.newSession()
        new_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        new_session.conf.set("spark.sql.files.openCostInBytes", 0)
        new_session.conf.set("spark.sql.files.maxPartitionNum", 4)
        return new_session

    return make_session


def deliver(folder, content, kind="cases", territory=1, sheet_id=1):
    partition_dir = (
        folder
        / f"count_sheets/kind={kind}/territory_id={territory}/sheet_id={sheet_id}"
    )
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / "sheet.csv").write_bytes(content)


def write_and_read_lines(spark, folder, texts, expression=lambda line: line):
    paths = [folder / f"{i}.csv" for i in range(len(texts))]
    for path, text in zip(paths, texts):
        path.write_bytes(text.encode("latin-1"))
    lines = read_csv_lines(spark, {path.as_uri(): LATIN_1 for path in paths})
    lines_by_file = {path.name: [] for path in paths}
    for file, line_no, line in sorted(
        collect_rows(lines.withColumn("line", expression(col("line"))))
    ):
        file_lines = lines_by_file[file.rpartition("/")[2]]
        assert line_no == len(file_lines)
        file_lines.append(line)
    return list(lines_by_file.values())


@pytest.mark.parametrize("split_bytes", [40, 700])
def test_quoted_line_breaks_across_splits_match_csv_module(
    session, tmp_path, split_bytes
):
    texts = make_corrupted_texts(
        ["a", "\xe9", ",", ',"', '"', '""', "\n", "\n", "\r\n"], 30, 400
    )
    texts = [
        text for text in texts if reference_parse_csv(text + "\nend")[-1] == ["end"]
    ]
    texts.append('a,"' + 'many, ""lines""\n\n' * 150 + '",b\n1,2,3')

    def parse_fields(line):
        return transform(csv_text.split_fields(line), csv_text.unquote)

    actual = write_and_read_lines(session(split_bytes), tmp_path, texts, parse_fields)
    assert actual == [reference_parse_csv(text) for text in texts]


def test_unclosed_quotes_across_splits_match_whole_text_parsing(
    spark, session, tmp_path
):
    prefixes = make_corrupted_texts(["a", "\rb", ",", ',"', '"', "\n", "\r\n"], 40, 60)
    suffixes = make_corrupted_texts(["a", ",", '""', "\n", "\r\n"], 40, 80)
    texts = [prefix + suffix for prefix, suffix in zip(prefixes, suffixes)]
    assert sum(reference_parse_csv(text + "\nend")[-1] != ["end"] for text in texts) > 5
    assert write_and_read_lines(session(40), tmp_path, texts) == evaluate_expression(
        spark, texts, csv_text.split_lines
    )


@pytest.mark.parametrize(
    "name",
    ["measures_ingest", "dated_sheet_ingest", "sheet_validation", "sheet_revisions"],
)
def test_jobs_return_same_rows_for_file_and_table_input(
    session, folders, tmp_path, name
):
    for sheet_id, territory, kind, _, content, _ in make_edge_case_tables()[
        "count_sheets"
    ]:
        deliver(
            tmp_path, b"\r\n" if content is None else content, kind, territory, sheet_id
        )
    actual = collect_rows(JOBS[name](session(1000), str(tmp_path)))
    expected = EXPECTED[name]
    assert_same_rows(
        actual, expected.rows(InputTables(folders["awkward"])), expected.n_keys
    )


def test_invalid_date_in_last_split_rejects_whole_file(session, tmp_path, monkeypatch):
    dates = [f"{date(2000, 1, 3) + timedelta(weeks=t):%d-%m-%Y}" for t in range(900)]
    for territory, labels in enumerate([dates, [*dates[:-1], "31-02-2020"]]):
        text = sheet(["Vale"], [range(900)], labels=labels)
        deliver(tmp_path, text.encode(), "cases_dated", territory, territory)
    spark = session(1000)
    captured_dfs = []
    original_line_numbers = csv_lines._line_numbers
    monkeypatch.setattr(
        csv_lines,
        "_line_numbers",
        lambda df: captured_dfs.append(df) or original_line_numbers(df),
    )

    cells = JOBS["dated_sheet_ingest"](spark, str(tmp_path), f"{tmp_path}/out")
    expected = [(0, t, t) for t in range(900)]
    assert sorted(collect_rows(cells.select("territory_id", "t", "y"))) == expected
    rejected = spark.read.parquet(f"{tmp_path}/out/rejected_sheets")
    assert collect_rows(rejected) == [(1, 1, ["31-02-2020"])]
    (splits_df,) = (df for df in captured_dfs if df.sparkSession is spark)
    assert splits_df.select("file", "split").distinct().count() > 20


def test_superseded_files_are_never_opened(spark, tmp_path, monkeypatch):
    for sheet_id in (9, 10):
        deliver(tmp_path, sheet(["Vale"], [[sheet_id]]).encode(), sheet_id=sheet_id)
    opened_files = []

    def spy_read_csv_lines(spark, encodings):
        opened_files.extend(file for file in encodings if tmp_path.name in file)
        return read_csv_lines(spark, encodings)

    monkeypatch.setattr(deliveries, "read_csv_lines", spy_read_csv_lines)
    assert [row.y for row in JOBS["sheet_ingest"](spark, str(tmp_path)).collect()] == [
        10
    ]
    assert [file.split("/")[-2] for file in opened_files] == ["sheet_id=10"]


@pytest.mark.parametrize("name", ["sheet_ingest", "stream_sheet_ingest"])
def test_empty_file_does_not_fall_back_to_older_version(spark, tmp_path, name):
    for territory in (1, 2):
        deliver(
            tmp_path,
            sheet(["Vale"], [[5]]).encode(),
            territory=territory,
            sheet_id=territory,
        )
    deliver(tmp_path, b"", territory=2, sheet_id=3)
    assert [row.territory_id for row in JOBS[name](spark, str(tmp_path)).collect()] == [
        1
    ]


def test_max_tile_size_is_independent_of_sheet_dimensions(spark, tmp_path):
    shapes = [sheets.TILE_SHAPE, (3000, 300), (300, 3000)]
    for territory, (weeks, width) in enumerate(shapes):
        text = sheet([f"c{i:05d}" for i in range(width)], [[7] * weeks] * width)
        deliver(tmp_path, text.encode(), territory=territory, sheet_id=territory)
    tiles = sheets.split_into_tiles(load_latest_sheets(spark, str(tmp_path), "cases"))
    row_size = length(to_json(struct("county_names", "labels", "lines")))
    cell_count = array_size("county_names") * array_size("lines")
    stats = sorted(
        collect_rows(
            tiles.groupBy("territory_id").agg(F.max(row_size), F.sum(cell_count))
        )
    )
    assert len({max_size for _, max_size, _ in stats}) == 1
    assert [n_cells for *_, n_cells in stats] == [
        weeks * width for weeks, width in shapes
    ]


def test_reads_compressed_files_and_names_with_special_characters(spark, tmp_path):
    (tmp_path / "100% [new] {a,b}?.csv").write_text("Week,a\n1,2\n")
    (tmp_path / "old.csv.gz").write_bytes(gzip.compress(b"Week,b\n1,3\n"))
    files = deliveries.read_plain_sheets(spark, str(tmp_path))
    cells = sheets.explode_sheet_cells(files.open(files.editions()))
    assert sorted(collect_rows(cells.select("county_name", "y"))) == [
        ("a", 2),
        ("b", 3),
    ]


def test_unsplittable_encoding_fails_fast():
    with pytest.raises(ValueError, match="UTF-16"):
        read_csv_lines(None, {"file:///cases.csv": "UTF-16"})
