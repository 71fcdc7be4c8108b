"""Test that each pipeline stage processes the output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import SCHEMA, generate_text


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a labelled test corpus and return its directory.

    IDs 0-59 are clean, 60-79 are low quality, 80-84 are exact duplicates of 0-4, and 85-89 are
    near-duplicates of 5-9.
    """
    texts = [generate_text(i) for i in range(60)]
    texts += [generate_text(i).replace(" ", " | ") for i in range(60, 80)]
    texts += [text.capitalize() for text in texts[:5]] + [
        f"{text} more" for text in texts[5:10]
    ]
    rows = [(i, text, "en", "web", len(text)) for i, text in enumerate(texts)]
    labels = [(i, int(i < 60), 0) for i in range(0, 80, 2)]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_only_clean_deduplicated_documents_are_mixed_and_packed(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    doc_counts = Counter(row.doc_id for row in pieces)
    assert sorted(doc_counts) == [*range(5, 60), *range(80, 85)]
    assert Counter(doc_counts.values()) == {1: 30, 2: 30}
    assert {row.tokens for row in pieces} == {120}


def test_written_sequences_contain_tokens_of_mixed_documents(spark, folder, tmp_path):
    corpus_pipeline.write_sequences(spark, folder, str(tmp_path))
    texts = dict(
        spark.read.parquet(f"{folder}/documents.parquet")["doc_id", "text"].collect()
    )
    doc_counts = Counter()
    for row in spark.read.parquet(f"{tmp_path}/sequences").collect():
        assert row.tokens == [
            word for doc_id in row.doc_ids for word in texts[doc_id].split()
        ]
        assert len(row.tokens) <= row.capacity
        doc_counts.update(row.doc_ids)
    assert sorted(doc_counts) == [*range(5, 60), *range(80, 85)]
    assert Counter(doc_counts.values()) == {1: 30, 2: 30}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows_and_empty_input(
    spark, odd, empty, folder, name, stage
):
    result_df = stage(spark, odd, folder)
    rows = result_df.collect()
    assert rows and stage(spark, empty, folder).count() == 0
    if name != "sequence_packing":
        assert result_df.dtypes == odd.dtypes and set(rows) <= set(odd.collect())
    if name.endswith("dedup"):
        assert len(rows) == len({row.doc_id for row in rows})
