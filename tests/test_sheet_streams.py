"""Test that streaming CSV files by path produces the same cells as a batch load."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from panelcast.jobs import JOBS
from panelcast.sources import deliveries
from panelcast.sources.csv_lines import read_csv_lines
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.tables import list_sheet_arrivals
from panelcast.streaming.landing import LandingZone
from panelcast.streaming.streams import enqueue_sheet_files, follow_sheet_files
from tests.awkward import make_edge_case_tables, sheet
from tests.plain import EXPECTED
from tests.plain.expectations import assert_same_rows, collect_rows
from tests.plain.tables import InputTables
from tests.test_sheet_files import deliver


def ingest_pending_files(spark, folder):
    """Enqueue the files in ``folder``, run the stream to completion and return the stored cells."""
    landing = LandingZone(spark, f"{folder}/landing", f"{folder}/out")
    enqueue_sheet_files(landing, f"{folder}/count_sheets")
    stream = follow_sheet_files(landing)
    stream.wait()
    return sorted(
        collect_rows(
            stream.result().select("territory_id", "sheet_id", "county_name", "y")
        )
    )


def test_file_replay_returns_same_rows_as_table_input(spark, folders, tmp_path):
    for sheet_id, territory, kind, _, content, _ in make_edge_case_tables()[
        "count_sheets"
    ]:
        deliver(tmp_path, content or b"", kind, territory, sheet_id)
    for i, path in enumerate(sorted(tmp_path.rglob("*.csv"))):
        os.utime(path, (0, 86_400 * (1 + i % 3)))

    actual = collect_rows(
        JOBS["stream_sheet_ingest"](spark, str(tmp_path), f"{tmp_path}/out")
    )
    expected = EXPECTED["stream_sheet_ingest"]
    assert_same_rows(
        actual, expected.rows(InputTables(folders["awkward"])), expected.n_keys
    )
    assert len(list(tmp_path.glob("out/progress/sheet_files/commits/[0-9]*"))) == 3


def test_arrivals_are_listed_without_reading_content(spark, tmp_path, capsys):
    deliver(tmp_path / "100% new", sheet(["Vale"], [[5]]).encode(), sheet_id=1)
    deliver(tmp_path / "100% new", sheet(["Vale"], [[6]]).encode(), sheet_id=2)
    deliver(tmp_path / "100% new", b"", sheet_id=3)
    os.utime(next(tmp_path.rglob("sheet_id=1/*.csv")), (0, 86_400))

    arrivals = list_sheet_arrivals(spark, f"{tmp_path}/100% new/count_sheets")
    arrivals.explain("formatted")
    assert "content:binary" not in capsys.readouterr().out
    received_at = dict(collect_rows(arrivals.select("sheet_id", "received_at")))
    assert received_at[1] < received_at[2] == received_at[3]


def test_restart_reads_only_newer_files_with_their_declared_encoding(
    spark, tmp_path, monkeypatch
):
    for territory in (1, 2, 3):
        deliver(
            tmp_path,
            sheet(["Vale"], [[5]]).encode(),
            "cases",
            territory,
            10 + territory,
        )
    assert ingest_pending_files(spark, tmp_path) == [
        (t, 10 + t, "Vale", 5) for t in (1, 2, 3)
    ]

    deliver(tmp_path, sheet(["Late"], [[1]]).encode(), territory=1, sheet_id=4)
    deliver(tmp_path, b"", territory=2, sheet_id=20)
    utf8_dir = (
        tmp_path / "count_sheets/kind=cases/territory_id=3/sheet_id=21/encoding=UTF-8"
    )
    utf8_dir.mkdir(parents=True)
    (utf8_dir / "sheet.csv").write_text('Week,"Łąka\nDolna"\n1,7\n', encoding="utf-8")
    # A file may be enqueued more than once, even within a single micro-batch.
    arrivals = list_sheet_arrivals(spark, f"{tmp_path}/count_sheets")
    arrivals.union(arrivals).write.parquet(f"{tmp_path}/landing/sheet_files/repeated")
    original_commit = KeyedTable.commit
    opened_files = set()

    def failing_commit(table):
        if tmp_path.name in table.path:
            raise RuntimeError("Stopped")
        original_commit(table)

    def spy_read_csv_lines(spark, encodings):
        opened_files.update(
            file.split("sheet_id=")[1] for file in encodings if tmp_path.name in file
        )
        return read_csv_lines(spark, encodings)

    monkeypatch.setattr(deliveries, "read_csv_lines", spy_read_csv_lines)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(KeyedTable, "commit", failing_commit)
        ingest_pending_files(spark, tmp_path)
    assert ingest_pending_files(spark, tmp_path) == [
        (1, 11, "Vale", 5),
        (3, 21, "Łąka\nDolna", 7),
    ]
    assert opened_files == {"20/sheet.csv", "21/encoding=UTF-8/sheet.csv"}
