"""Test that the weekly feed audit keeps task sizes bounded as the input grows."""

import re
from datetime import date

from panelcast.operators.versions import preaggregate_duplicates
from panelcast.plans import panels


def test_audit_scales_partitions_with_input_and_avoids_per_report_aggregation(
    spark, tmp_path, capsys, monkeypatch
):
    # 60 weeks of three reports, each delivered 200 times. The last week's latest count is null.
    reports = spark.range(36_000, numPartitions=2).selectExpr(
        "id % 180 AS report_id",
        "1L AS county_id",
        "date_add(DATE '2020-03-04', 7 * int(id % 60)) AS week_date",
        "nullif(id % 180 - 125, 54) AS cases",
    )
    reports.write.parquet(f"{tmp_path}/weekly_counts.parquet")
    spark.range(0).toDF("county_id").write.parquet(f"{tmp_path}/counties.parquet")
    input_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("weekly_counts.parquet/*.parquet")
    )
    monkeypatch.setattr(panels, "SORTED_TASK_BYTES", input_bytes // 7)

    audit = panels.series_audit(spark, str(tmp_path))
    audit.explain()
    plan = capsys.readouterr().out
    assert re.search(r"hashpartitioning\(county_id.*, 7\)", plan)
    assert not re.search(r"Aggregate\(keys=\[[^\]]*(report_id|week_start)", plan)
    date_range = date(2020, 3, 2), date(2021, 4, 19)
    assert audit.collect() == [
        (1, *date_range, 60, 35_820, 60, 0, 1, 5, False, "ready")
    ]


def test_duplicates_are_preaggregated_before_shuffle(spark):
    df = spark.range(30_000, numPartitions=1).selectExpr(
        "nullif(id % 2, 0) AS report_id"
    )
    aggregated = preaggregate_duplicates(df).collect()
    assert len(aggregated) == 6 and set(aggregated) == {(1, 5000), (None, 5000)}
