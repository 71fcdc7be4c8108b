"""End-to-end tests that run the corpus jobs through the CLI."""

import pytest

from panelcast.llm import cli
from panelcast.llm.tables import SCHEMAS
from tests.llm.corpus import make_documents_df, generate_text


@pytest.fixture
def result_of(spark, tmp_path):
    def run_job(job, input_dir, *options):
        cli.main([job, str(input_dir), "--output", f"{tmp_path}/{job}", *options])
        return spark.read.parquet(f"{tmp_path}/{job}/result").collect()

    return run_job


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())


def test_options_are_passed_to_operator(spark, tmp_path, result_of):
    texts = [generate_text(0), " ".join(reversed(generate_text(0).split()[:90]))]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = result_of("near_dedup", tmp_path, "--shingle-words", "1", "--percent", "60")
    assert [row.component_id for row in rows] == [0, 0]


def test_warc_index_reads_archives_written_by_round_trip_job(
    spark, tmp_path, result_of
):
    pages = spark.createDataFrame(
        [(i, None, generate_text(i % 2)) for i in range(5)], SCHEMAS["pages"]
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    assert len(result_of("warc_round_trip", tmp_path)) == 5
    rows = result_of("warc_index", tmp_path / "warc_round_trip/archives")
    assert {row.record_type: row.records for row in rows} == {
        "response": 2,
        "revisit": 3,
    }


def test_patterns_only_scan_detects_secrets_without_reviewed_findings(
    spark, tmp_path, result_of
):
    # This is a dummy password, not a real credential.
    make_documents_df(spark, ["password = opensesame"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = result_of("secret_scan", tmp_path, "--patterns-only")
    assert [row.spans for row in rows] == ["assign:0:21"]
