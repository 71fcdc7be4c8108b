"""Test the tables and files that jobs write to their output folders."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest
from panelcast.plans.sheets import dated_sheet_ingest, sheet_export
from panelcast.plans.upkeep import predict_with_saved_models, publish_forecasts
from tests.awkward import write_tables
from tests.plain import EXPECTED, models
from tests.plain.expectations import assert_same_rows, collect_rows
from tests.plain.tables import InputTables


@pytest.fixture
def stored(spark, run):
    """Return a function that reads selected columns of a job's output table as sorted tuples.

    The job runs on the edge-case ("awkward") dataset.
    """

    def read_output(job, table, *columns):
        df = spark.read.parquet(f"{run(job, 'awkward').output}/{table}")
        return sorted(collect_rows(df.select(*columns)))

    return read_output


@pytest.mark.parametrize("data", ["awkward"])
@pytest.mark.parametrize(
    "job",
    [
        "dated_sheet_ingest",
        "arima_order_study",
        "arima_backtest_study",
        "arima_outlook_study",
    ],
)
def test_sheets_with_invalid_dates_are_rejected(stored, job, data):
    rejected = dict(stored(job, "rejected_sheets", "territory_id", "bad_labels"))
    first_labels = {
        territory_id: labels[0] for territory_id, labels in rejected.items()
    }
    assert first_labels == {3: " ", 8: "31-02-2020"}


def test_error_tables_record_failure_reasons(stored, run):
    assert dict(stored("sheet_ingest", "empty_sheets", "territory_id", "reason")) == {
        **dict.fromkeys([4, 5, 6], "no data lines"),
        7: "no county columns",
    }
    reasons = [
        reason for (reason,) in stored("sheet_validation", "faulty_lines", "reason")
    ]
    sheets = run("sheet_validation", "awkward").named
    assert sum("ragged" in reason for reason in reasons) == sum(
        s.ragged_lines for s in sheets
    )
    assert sum("label" in reason for reason in reasons) == sum(
        s.bad_labels for s in sheets
    )
    assert dict(
        stored("fit_arima_configured", "rejected_settings", "county_id", "reason")
    ) == {
        121: "p is missing",
        122: "d is missing",
        123: "p is outside 0 to 9",
    }
    assert dict(
        stored("fit_arima_configured", "failed_fits", "county_id", "reason")
    ) == {
        11: "a fit has no optimum, or its solver ran out of steps",
        111: "too few weeks",
        999: "too few weeks",
    }


def test_quarantined_rows_are_deduplicated_and_unmodified(stored, folders):
    tables = InputTables(folders["awkward"])
    invalid_ids = {
        row[0] for row in EXPECTED["parse_week_labels"].rows(tables) if not row[1]
    }
    entries = [
        tuple(vars(row).values()) for row in tables.distinct("cell_entries", "entry_id")
    ]
    for job in ("parse_week_labels", "stream_cell_upsert"):
        assert stored(job, "quarantine", "*") == sorted(
            row for row in entries if row[0] in invalid_ids
        )
    notices = tables.distinct("case_notices", "notice_id")
    invalid_notice_ids = [
        (row.notice_id,) for row in notices if None in (row.county_id, row.confirmed_at)
    ]
    assert stored("notices_to_panel", "quarantine", "notice_id") == sorted(
        invalid_notice_ids
    )


@pytest.mark.parametrize("again", ["sample", "empty"])
def test_republishing_model_overwrites_only_its_partition(
    spark, folders, run, tmp_path, again
):
    publish_forecasts(spark, folders["awkward"], str(tmp_path))
    published_df = publish_forecasts(
        spark, folders[again], str(tmp_path), models=["ols"]
    )
    expected = [
        row for row in run("publish_forecasts", "awkward").rows if row[1] != "ols"
    ]
    expected += [row for row in run("publish_forecasts", again).rows if row[1] == "ols"]
    assert_same_rows(collect_rows(published_df), expected, 2)

    summaries = []
    for path in tmp_path.glob("csv/model=*/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            summaries += [row["summary"] for row in csv.DictReader(file)]
    assert sorted(summaries) == sorted(row[2] for row in expected)


def test_reloaded_models_reproduce_predictions(spark, folders, run):
    training_run = run("saved_model_predictions", "awkward")
    predictions_df = predict_with_saved_models(
        spark, folders["awkward"], training_run.output
    )
    assert_same_rows(collect_rows(predictions_df), training_run.rows, 2)


def test_exported_files_load_as_dated_sheets(spark, folders, tmp_path):
    sheet_export(spark, folders["awkward"], f"{tmp_path}/out")
    sheet_export(spark, folders["sample"], f"{tmp_path}/out")
    cells_df = dated_sheet_ingest(spark, f"{tmp_path}/out").filter("NOT filled")
    tables = InputTables(folders["sample"])
    expected = [
        (
            tables.counties[county_id].territory_id,
            tables.counties[county_id].county_name,
            *point,
        )
        for county_id, series in tables.series.items()
        for point in zip(series.weeks, series.y)
    ]
    assert_same_rows(
        collect_rows(cells_df.select("territory_id", "county_name", "week_start", "y")),
        expected,
        3,
    )


def test_exported_names_round_trip_in_both_encodings_alongside_plain_csv(
    spark, tmp_path
):
    names = [(1, "V\xe9l"), (1, "\u0141od"), (1, 'Two\n"Lines"'), (2, "V\xe9l")]
    week = date(2020, 3, 2)
    tables = {
        "counties": [(i, *name) for i, name in enumerate(names)],
        "weekly_counts": [
            (i, i, week, 10 + i, 0, None, datetime(2020, 3, 9)) for i in range(4)
        ],
    }
    input_dir = write_tables(spark, tmp_path, tables)
    sheet_export(spark, input_dir, f"{tmp_path}/out")
    partition_dir = (
        tmp_path / "out/count_sheets/kind=cases_dated/territory_id=3/sheet_id=3"
    )
    partition_dir.mkdir(parents=True)
    (partition_dir / "cases.csv").write_text("Week,V\xe9l\n02-03-2020,14\n", "latin-1")

    cells_df = dated_sheet_ingest(spark, f"{tmp_path}/out").orderBy("y")
    expected = [(*name, 10 + i) for i, name in enumerate([*names, (3, "V\xe9l")])]
    assert collect_rows(cells_df.select("territory_id", "county_name", "y")) == expected
    with pytest.raises(ValueError, match="input folder"):
        sheet_export(spark, input_dir, f"file://{input_dir}/")
