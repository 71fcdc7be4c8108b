"""Tests for line deduplication against plain Python and SQL reference implementations."""

import random
from collections import defaultdict

import duckdb
import pyarrow as pa
import pytest

from panelcast.llm import jobs, line_dedup
from panelcast.llm.jobs_sql import DEDUPLICATED_LINES
from panelcast.llm.line_dedup import (
    drop_repeated_lines,
    judge_range,
    build_keep_bitmaps,
    get_deduplicated_texts,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    lower_ascii,
    generate_text,
    to_sorted_tuples,
)

FOOTER = "All rights reserved by the publisher of this page"


def reference_texts(rows, min_chars=40, min_documents=5):
    def normalise(line):
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    def should_keep(doc_id, line):
        ids = doc_ids_by_line[normalise(line)]
        max_id = max(ids - {None}, default=None)
        return (
            len(normalise(line)) < min_chars
            or len(ids) < min_documents
            or doc_id == max_id
        )

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in doc_lines:
        for line in lines:
            doc_ids_by_line[normalise(line)].add(doc_id)
    kept_lines_per_doc = [
        [line for line in lines if should_keep(doc_id, line)]
        for doc_id, lines in doc_lines
    ]
    return to_sorted_tuples(
        (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        for (doc_id, lines), kept_lines in zip(doc_lines, kept_lines_per_doc)
    )


def run_line_dedup(documents, *thresholds):
    return to_sorted_tuples(
        get_deduplicated_texts(
            documents, build_keep_bitmaps(documents, *thresholds)
        ).collect()
    )


@pytest.mark.parametrize("ranges", [1, 7, 60])
def test_matches_python_reference_regardless_of_range_boundaries(
    spark, monkeypatch, ranges
):
    monkeypatch.setattr(line_dedup, "task_count", lambda _: ranges)
    rng = random.Random(0)
    line_pool = [generate_text(i, 12) for i in range(90)] + [
        "short",
        "",
        "é" * 39,
        "é" * 40,
        "É" * 40,
    ] * 3
    line_pool += [FOOTER, f"\t{FOOTER.upper()} \r", f"\xa0{FOOTER}"] * 12
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(9))) for _ in range(150)]
    assert run_line_dedup(make_documents_df(spark, texts)) == reference_texts(
        list(enumerate(texts))
    )


def test_bitmap_encodes_kept_runs_and_highest_doc_id_keeps_duplicates(spark):
    texts = [f"{FOOTER}\na\nb\n{FOOTER}\n{FOOTER}\nc", FOOTER, "d\n", FOOTER, FOOTER]
    bitmaps = build_keep_bitmaps(
        make_documents_df(spark, [*texts, f"{FOOTER}\n{FOOTER}"])
    ).orderBy("doc_id")
    assert "text" not in bitmaps.columns
    runs = [[tuple(run) for run in row.kept_runs] for row in bitmaps.collect()]
    assert runs == [[(1, 2), (5, 1)], [], [(0, 2)], [], [], [(0, 2)]]


@pytest.mark.parametrize("batch_rows", [1, 4, 1000])
def test_range_defers_only_leading_documents_of_boundary_hashes(batch_rows):
    doc_counts = {b"a": 300, b"b": 2, b"c": 3, b"d": 300}
    rows = [
        {"hash": h, "doc_id": -i}
        for h, count in doc_counts.items()
        for i in range(count)
    ]
    batches = pa.Table.from_pylist(rows).to_batches(batch_rows)
    result = pa.Table.from_batches(judge_range(3, iter(batches))).to_pylist()
    expected = [(h, -i, i < 3) for h in (b"a", b"d") for i in range(300)]
    expected += [(b"c", -1, False), (b"c", -2, False)]
    assert to_sorted_tuples(row.values() for row in result) == to_sorted_tuples(
        expected
    )


def test_duplicate_and_null_ids_count_once_and_keep_their_own_lines(spark):
    rows = [(1, f"one\n{FOOTER}")] * 9 + [
        (1, f"{FOOTER}\nother"),
        (None, FOOTER),
        (None, "x"),
    ]
    for extra_rows in ([], [(0, FOOTER)]):
        documents = spark.createDataFrame(rows + extra_rows, "doc_id int, text string")
        assert run_line_dedup(documents, 40, 3) == reference_texts(
            rows + extra_rows, 40, 3
        )


def test_handles_edge_case_rows_and_empty_input(odd, empty):
    expected = reference_texts([row[:2] for row in EDGE_CASE_ROWS], 0, 2)
    bitmaps = build_keep_bitmaps(odd, 0, 2)
    assert to_sorted_tuples(get_deduplicated_texts(odd, bitmaps).collect()) == expected

    changed_texts = {
        doc_id: text for doc_id, _, n_dropped, text in expected if n_dropped
    }
    expected_rows = [
        (row[0], changed_texts.get(row[0], row[1]), *row[2:]) for row in odd.collect()
    ]
    assert to_sorted_tuples(
        drop_repeated_lines(odd, bitmaps).collect()
    ) == to_sorted_tuples(expected_rows)
    assert run_line_dedup(empty) == []


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.execute(DEDUPLICATED_LINES).fetchall()
    assert any(row[2] for row in expected)
    assert to_sorted_tuples(
        jobs.line_dedup(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)
