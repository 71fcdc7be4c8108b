"""Test that stored results stay consistent across failures, retries and restarts."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import xxhash64

from panelcast.models import Linear
from panelcast.operators.versions import split_by_arrival
from panelcast.plans.inputs import load_differenced_cases
from panelcast.sources import folders as file_calls
from panelcast.sources import keyed_table
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.tables import read_table
from panelcast.stores.backtests import BacktestStore
from panelcast.stores.cells import CellStore
from panelcast.stores.forecasts import ForecastStore
from panelcast.stores.scores import ScoreStore
from panelcast.streaming import streams
from panelcast.streaming.backfills import stream_weekly_notices
from panelcast.streaming.landing import LandingZone
from tests.plain import EXPECTED
from tests.plain.expectations import assert_same_rows, collect_rows
from tests.plain.tables import InputTables


class Stopped(Exception):
    pass


@pytest.fixture
def stop_at_commit(monkeypatch, tmp_path):
    """Make the next commit of the named table fail, as if the job were killed just before it."""
    original_mark = file_calls.mark
    tables_to_fail = []

    def failing_mark(spark, path):
        if (
            tables_to_fail
            and str(tmp_path) in path
            and f"/{tables_to_fail[0]}/" in path
        ):
            raise Stopped(tables_to_fail.pop())
        original_mark(spark, path)

    monkeypatch.setattr(file_calls, "mark", failing_mark)
    return tables_to_fail.append


def get_committed_file_mtimes(folder):
    markers = [
        path
        for name in ("_CHANGES", "_SNAPSHOT", "_COMPLETE")
        for path in Path(folder).rglob(name)
    ]
    return {
        path: path.stat().st_mtime_ns
        for marker in markers
        for path in marker.parent.iterdir()
    }


def get_input_dirs(df):
    return {Path(file).parent for file in df.inputFiles()}


def assert_matches_reference(df, job_name, folder):
    expected = EXPECTED[job_name]
    assert_same_rows(
        collect_rows(df), expected.rows(InputTables(folder)), expected.n_keys
    )


def test_upsert_replaces_all_rows_for_a_key_across_compactions(spark, tmp_path):
    table, expected = (
        KeyedTable(spark, str(tmp_path), "k int, v int", ["k"], compact_every=2),
        {},
    )
    assert table.read().count() == 0
    for batch in (
        {1: [1, 2], 2: [3]},
        {1: [4]},
        {},
        {3: [5]},
        {2: [6, 7]},
        {1: [8], 2: [9]},
    ):
        table.upsert(
            spark.createDataFrame(
                [(k, v) for k in batch for v in batch[k]], table.schema
            )
        )
        expected |= batch
        assert sorted(collect_rows(table.read())) == sorted(
            (k, v) for k in expected for v in expected[k]
        )
        versions_per_bucket = Counter(
            folder.name for folder in get_input_dirs(table.read())
        )
        assert max(versions_per_bucket.values()) <= 2
    assert list(tmp_path.glob("*/_BUCKETS"))


def test_single_key_batch_reads_writes_and_compacts_only_its_bucket(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "k bigint, v int", ["k"], compact_every=2, buckets=8
    )
    table.upsert(spark.range(200).selectExpr("id AS k", "0 AS v"))
    reopened = replace(table, buckets=3)
    for value in (1, 2, 3):
        batch = spark.createDataFrame([(7, value)], "k int, v int")
        reopened.upsert(batch)
    stored = reopened.read(only=batch)
    assert collect_rows(stored) == [(7, 3)] and table.read().count() == 200
    (bucket,) = {folder.name for folder in get_input_dirs(stored)}
    writes_per_bucket = Counter(
        folder.name for folder in tmp_path.glob("version=*/bucket=*")
    )
    assert (
        writes_per_bucket.pop(bucket) == 5
        and list(writes_per_bucket.values()) == [1] * 7
    )


def test_key_lookup_scans_small_fraction_of_table_after_growth(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    table = KeyedTable(session, str(tmp_path), "k bigint, v int", ["k"])
    for n_rows in (10, 2_000_000):
        table.upsert(session.range(n_rows).selectExpr("id AS k", f"{n_rows} AS v"))
    keys = range(0, 2_000_000, 100_000)
    actual = table.read(only=session.createDataFrame([(k,) for k in keys], "k int"))
    assert sorted(actual.collect()) == [(k, 2_000_000) for k in keys]
    scans = actual._jdf.queryExecution().executedPlan().collectLeaves()
    rows_read = (
        scans.apply(i).metrics().apply("numOutputRows") for i in range(scans.size())
    )
    assert max(metric.value() for metric in rows_read) <= 200_000


def test_scores_remain_correct_after_rebucketing(spark, folders, tmp_path, monkeypatch):
    def fake_size(spark, path, original_size=file_calls.size):
        is_large = f"{tmp_path}/pairs/version=000000002" in path
        return (
            keyed_table.GROWTH * keyed_table.BUCKET_BYTES
            if is_large
            else original_size(spark, path)
        )

    monkeypatch.setattr(file_calls, "size", fake_size)
    store = ScoreStore(spark, str(tmp_path))
    names = ("issued_forecasts", "weekly_counts")
    tables = [read_table(spark, folders["awkward"], name) for name in names]
    bucket_counts = []
    for predicate in ("county_id = 1", "county_id NOT IN (1, 2)", "county_id = 2"):
        store.merge(*(df.filter(predicate) for df in tables))
        bucket_counts.append(store.pairs.bucket_count())
    assert bucket_counts == [2, 8, 8]
    assert_matches_reference(
        store.scores.read(), "stream_forecast_errors", folders["awkward"]
    )


def test_scores_are_reaggregated_only_for_affected_buckets(spark, folders, tmp_path):
    store = ScoreStore(spark, str(tmp_path))
    tables = [
        read_table(spark, folders["awkward"], t)
        for t in ("issued_forecasts", "weekly_counts")
    ]
    store.merge(*(df.filter("county_id <> 1") for df in tables))
    store.merge(*(df.filter("county_id = 1") for df in tables))
    sums = (
        spark.read.parquet(f"{tmp_path}/sums")
        .select("version", "pair_bucket")
        .distinct()
    )
    assert Counter(row.version for row in sums.collect()) == {1: 2, 2: 1}
    assert_matches_reference(
        store.scores.read(), "stream_forecast_errors", folders["awkward"]
    )


def test_repeated_backfill_does_not_duplicate_rows(spark, folders, tmp_path):
    for _ in range(2):
        totals = stream_weekly_notices(spark, folders["awkward"], str(tmp_path))
    landed = spark.read.parquet(
        f"{tmp_path}/landing/case_notices", recursiveFileLookup=True
    )
    assert (
        landed.count() == read_table(spark, folders["awkward"], "case_notices").count()
    )
    assert_matches_reference(totals, "stream_weekly_notices", folders["awkward"])


def test_cell_merge_is_atomic_and_idempotent(spark, folders, tmp_path, stop_at_commit):
    store = CellStore(spark, str(tmp_path))
    early, late = split_by_arrival(
        read_table(spark, folders["awkward"], "cell_entries"), 2
    )
    store.merge(late)
    before = sorted(collect_rows(store.cells.read()))

    stop_at_commit("cells")
    with pytest.raises(Stopped):
        store.merge(early)
    assert sorted(collect_rows(store.cells.read())) == before

    store.merge(early)
    mtimes = get_committed_file_mtimes(tmp_path)
    store.merge(late)
    assert get_committed_file_mtimes(tmp_path) == mtimes
    assert_matches_reference(store.cells.read(), "panel_upsert", folders["awkward"])
    undated_ids = [
        row[0]
        for row in EXPECTED["parse_week_labels"].rows(InputTables(folders["awkward"]))
        if not row[1]
    ]
    assert sorted(row.entry_id for row in store.quarantine.read().collect()) == sorted(
        undated_ids
    )


def test_forecast_refit_is_idempotent(spark, folders, tmp_path):
    store = ForecastStore(spark, str(tmp_path))
    reports, counties = (
        read_table(spark, folders["awkward"], t) for t in ("weekly_counts", "counties")
    )
    store.merge(reports, counties, run_no=1)
    mtimes = get_committed_file_mtimes(tmp_path)
    store.merge(split_by_arrival(reports)[-1], counties, run_no=2)
    assert get_committed_file_mtimes(tmp_path) == mtimes


def test_resumed_backtest_skips_completed_models_and_hides_uncommitted_results(
    spark, folders, tmp_path, stop_at_commit
):
    store = BacktestStore(spark, str(tmp_path))
    series = load_differenced_cases(spark, folders["awkward"])
    models = {name: Linear(name) for name in ("mean", "ols", "lasso")}
    assert store.scores().count() == 0
    stop_at_commit("ols")
    with pytest.raises(Stopped):
        store.run(series, models, run_no=1)
    assert {row.model for row in store.scores().collect()} == {"mean"}

    store.run(series, models, run_no=2)
    mtimes = get_committed_file_mtimes(tmp_path)
    store.run(series, models, run_no=3)
    assert get_committed_file_mtimes(tmp_path) == mtimes
    assert_matches_reference(store.scores(), "resume_backtests", folders["awkward"])


# Each case is (reference job, stream function, input tables, table whose commit fails).
RESTART_CASES = [
    ("stream_sheet_ingest", streams.follow_sheets, ["count_sheets"], "cells"),
    ("stream_cell_upsert", streams.follow_cells, ["cell_entries"], "cells"),
    ("stream_weekly_notices", streams.follow_notices, ["case_notices"], "totals"),
    ("stream_forecast_refresh", streams.follow_reports, ["weekly_counts"], "forecasts"),
    ("stream_forecast_refresh", streams.follow_reports, ["weekly_counts"], "series"),
    (
        "stream_forecast_errors",
        streams.follow_forecast_errors,
        ["issued_forecasts", "weekly_counts"],
        "pairs",
    ),
]


@pytest.mark.parametrize("name, follow, tables, failing", RESTART_CASES)
def test_restarted_stream_does_not_lose_or_duplicate_rows(
    spark, folders, tmp_path, stop_at_commit, name, follow, tables, failing
):
    """Deliver half of the rows, then all of them, and restart after the second batch fails."""
    folder = folders["awkward"]
    landing = LandingZone(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    static_dfs = (
        [read_table(spark, folder, "counties")]
        if follow is streams.follow_reports
        else []
    )
    inputs = {table: read_table(spark, folder, table) for table in tables}
    for table, df in inputs.items():
        half_df = df.filter(xxhash64(df.columns[0]) > 0)
        landing.deliver(table, half_df if table == tables[0] else df.limit(0))
    follow(landing, *static_dfs).wait()

    for table, df in inputs.items():
        landing.deliver(table, df)
    stop_at_commit(failing)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        follow(landing, *static_dfs).wait()

    stream = follow(landing, *static_dfs)
    stream.wait()
    assert_matches_reference(stream.result().drop("run_no"), name, folder)
