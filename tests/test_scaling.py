"""Test that query plans and partitioning scale with data volume."""

import re
import threading
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from panelcast.jobs import JOBS
from panelcast.operators import partitioning, ranking, sheets, wide_layout
from panelcast.operators.partitioning import repartition_by_cost, salted_join
from panelcast.plans.monitoring import approx_reporting_counties
from panelcast.session import make_scratch_path
from panelcast.sources import outputs
from tests.plain import EXPECTED
from tests.plain.expectations import assert_same_rows, collect_rows
from tests.plain.tables import InputTables

LAZY_JOBS = [
    name for name, job in JOBS.items() if "output_dir" not in job.__annotations__
]


@pytest.fixture
def plan_of(spark, folders, capsys):
    def explain(name):
        JOBS[name](spark, folders["sample"]).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def trees_of(spark, folders, capsys, monkeypatch):
    """Return a function that captures the physical plans of a job's stored outputs and result.

    Plans are printed as trees, with parent nodes before their children.
    """
    original_store = outputs._store
    test_thread = threading.current_thread()

    def explain_and_store(df, *args, **kwargs):
        if threading.current_thread() is test_thread:
            df.explain()
        return original_store(df, *args, **kwargs)

    def explain(name):
        monkeypatch.setattr(outputs, "_store", explain_and_store)
        JOBS[name](spark, folders["awkward"]).explain()
        # Line breaks inside a literal do not start a new plan node.
        return re.sub(r"\n(?![ :]*[+:]- )", " ", capsys.readouterr().out)

    return explain


@pytest.fixture
def no_small_tables(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_cross_join_forced_broadcast_row_udf_or_note_scan(
    plan_of, no_small_tables, name
):
    assert not re.search(
        "Cartesian|Broadcast|BatchEvalPython|note:string", plan_of(name)
    )


@pytest.mark.parametrize(
    "name", ["forecast_mean", "backtest_mean", "lag_embedding", "clean_cells"]
)
def test_baseline_and_preprocessing_use_no_python_udfs(plan_of, name):
    assert "Python" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["forecast_ols", "backtest_lasso", "backtest_arima", "adf_test"]
)
def test_model_is_fitted_once_without_extra_shuffle(trees_of, name):
    plans = trees_of(name)
    assert (plans.count("- Exchange"), plans.count("- ArrowEvalPython")) == (2, 1)
    assert "partial_max_by" in plans


@pytest.mark.parametrize(
    "name, costly_step",
    [
        ("forecast_forest_legacy", "partial_max_by.address"),
        ("arima_order_study", "Project .*regexp_replace"),
        ("fit_arima_configured", "partial_max_by.cases"),
        ("forecast_arima_configured", "partial_max_by.cases"),
    ],
)
def test_counties_are_filtered_before_series_are_built(trees_of, name, costly_step):
    intermediate_nodes = r"(?:[ :+-]*(?:Project|Sort) .*\n)*"
    assert re.search(
        rf"{costly_step}.*\n{intermediate_nodes}.*LeftSemi", trees_of(name)
    )


@pytest.mark.parametrize(
    "name, column", [("sheet_revisions", "content"), ("as_of_forecast", "cases")]
)
def test_large_table_is_scanned_once(trees_of, name, column):
    assert len(re.findall(rf"FileScan parquet \S*{column}#", trees_of(name))) == 1


def test_latest_sheet_versions_are_selected_without_reading_content(trees_of):
    selection_plan, cells_plan = trees_of("measures_ingest").split(
        "== Physical Plan =="
    )[1:3]
    assert "max_by" in selection_plan and "content" not in selection_plan
    assert "max_by" not in cells_plan and re.search(
        r"LeftSemi.*\n.*content", cells_plan
    )


def test_counties_are_not_cross_joined_with_target_weeks(trees_of):
    assert "subquery" not in trees_of("top_three_hits").lower()


def test_partition_count_scales_with_number_of_fits(spark):
    fits_per_task = 1000
    fits = spark.range(9 * fits_per_task)
    repartitioned = repartition_by_cost(
        fits, lit(partitioning.TARGET_TASK_SECONDS / fits_per_task), "id"
    )
    sizes = [
        row[1] for row in repartitioned.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == fits.count() and max(sizes) <= fits_per_task


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 3, Partial" in plan_of("top_by_vector")


def test_large_territory_is_split_across_tasks_without_changing_ranks(
    spark, monkeypatch
):
    df = spark.range(3000).selectExpr(
        "if(id < 2000, 7, nullif(id % 40, 0)) AS territory_id",
        "nullif(pmod(hash(id), 5), 0) AS forecast_2",
        "id AS column_no",
    )
    order = ranking.order_by_step("column_no")
    expected = set(ranking.top(df, ["territory_id"], order, places=3000).collect())
    monkeypatch.setattr(ranking, "ROWS_PER_SORT", 250)
    actual = ranking.rank_within_groups(df, ["territory_id"], order)
    assert set(actual.collect()) == expected and actual.count() == 3000
    sort_groups = spark.read.parquet(*actual.inputFiles()).groupBy(
        "territory_id", "range_no"
    )
    assert max(row["count"] for row in sort_groups.count().collect()) < 500


def test_salted_join_keeps_every_row_of_a_hot_key(spark, no_small_tables):
    skewed_df = spark.range(3000).withColumn(
        "key", when(col("id") >= 10, 0).otherwise(col("id"))
    )
    lookup = spark.range(5).select(
        col("id").alias("key"), (col("id") * 10).alias("value")
    )
    actual = salted_join(skewed_df, lookup, "key", "id")
    expected = skewed_df.join(lookup, "key")
    assert sorted(actual.collect()) == sorted(expected.collect())


@pytest.mark.parametrize(
    "name", ["sheet_ingest", "sheet_validation", "sheet_revisions", "sheet_export"]
)
def test_results_are_independent_of_tile_and_chunk_size(
    spark, folders, monkeypatch, name
):
    monkeypatch.setattr(sheets, "TILE_SHAPE", (5, 2))
    monkeypatch.setattr(wide_layout, "IDS_PER_PIECE", 3)
    expected = EXPECTED[name]
    actual = collect_rows(JOBS[name](spark, folders["awkward"]))
    assert_same_rows(
        actual, expected.rows(InputTables(folders["awkward"])), expected.n_keys
    )


def test_approx_county_count_is_accurate_and_ignores_duplicates(spark, tmp_path):
    reports = spark.range(200_000).selectExpr(
        "id AS county_id",
        "DATE '2021-01-06' AS week_date",
        "1L AS cases",
        "TIMESTAMP_NTZ '2021-01-14 00:00' AS received_at",
    )
    estimates = []
    for name, df in ("once", reports.coalesce(1)), (
        "twice",
        reports.union(reports).repartition(5),
    ):
        df.write.parquet(f"{tmp_path}/{name}/weekly_counts.parquet")
        estimates.append(
            approx_reporting_counties(spark, f"{tmp_path}/{name}").first()[2:]
        )
    assert estimates[0] == estimates[1] == pytest.approx((200_000, 0), rel=0.03)


def test_scratch_path_requires_checkpoint_dir_on_a_cluster():
    def make_fake_session(**settings):
        return SimpleNamespace(
            conf={f"spark.{k.replace('_', '.')}": v for k, v in settings.items()}
        )

    session = make_fake_session(master="yarn", checkpoint_dir="hdfs:///scratch/")
    assert make_scratch_path(session, "a").startswith("hdfs:///scratch/a-")
    assert make_scratch_path(session, "a") != make_scratch_path(session, "a")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_path(make_fake_session(master="yarn"), "a")
