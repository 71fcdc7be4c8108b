"""Tests for exact deduplication against plain Python and SQL reference implementations."""

import hashlib

import duckdb
import pytest
from pyspark.sql.functions import length

from panelcast.llm import exact_dedup, jobs
from panelcast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from panelcast.llm.jobs_sql import EXACT_DUPLICATES
from panelcast.sources.outputs import materialise
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    lower_ascii,
    to_sorted_tuples,
)


def reference_groups(rows):
    groups = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0))):
        groups.setdefault(lower_ascii(text), []).append(doc_id)
    return to_sorted_tuples(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize("salts", [1, 3, 100])
def test_groups_skewed_text_across_partitions_and_salts(spark, salts):
    texts = ["Hot", "hOT", "É", "é", "hot "] * 60 + [
        f"text {i % 70}" for i in range(100)
    ]
    documents = make_documents_df(spark, texts, partitions=9)
    result = find_exact_duplicates(documents, salts=salts)
    assert to_sorted_tuples(result.collect()) == reference_groups(enumerate(texts))


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    texts = ["ab", "cd", "AB", "ef", "cd"] * 8
    result = find_exact_duplicates(
        make_documents_df(spark, texts, 6), digest=length, salts=2
    )
    assert to_sorted_tuples(result.drop("digest").collect()) == to_sorted_tuples(
        row[:-1] for row in reference_groups(enumerate(texts))
    )


def test_handles_edge_case_rows_and_empty_input(odd, empty):
    expected = reference_groups(row[:2] for row in EDGE_CASE_ROWS)
    result = find_exact_duplicates(odd.repartition(5))
    assert to_sorted_tuples(result.collect()) == expected
    assert find_exact_duplicates(empty).count() == 0

    canonical_ids = {row[1] for row in expected}
    expected_rows = {tuple(row) for row in odd.collect() if row.doc_id in canonical_ids}
    assert to_sorted_tuples(drop_exact_duplicates(odd).collect()) == to_sorted_tuples(
        expected_rows
    )


def test_keeps_unique_text_that_shares_id_with_duplicate(spark):
    rows = [(2 * i, f"unique {i}") for i in range(10)]
    rows += [(2 * i + 1, f"copy {i}") for i in range(10)]
    duplicates = [(2 * i, f"copy {i}") for i in range(10)]
    documents = spark.createDataFrame(rows + duplicates, "doc_id int, text string")
    assert to_sorted_tuples(
        drop_exact_duplicates(documents).collect()
    ) == to_sorted_tuples(rows)


def test_job_matches_reference_sql_without_python_udfs_or_collect_list(
    spark, sample_dir, capsys, monkeypatch
):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.execute(EXACT_DUPLICATES).fetchall()
    monkeypatch.setattr(
        exact_dedup, "materialise", lambda df: df.explain() or materialise(df)
    )
    result = jobs.exact_dedup(spark, sample_dir)
    result.explain()
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(expected)
    plans = capsys.readouterr().out
    assert (
        plans.count("FileScan parquet [doc_id") == 2 and "partial_max(doc_id" in plans
    )
    assert "collect_" not in plans and "Python" not in plans
