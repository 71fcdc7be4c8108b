"""Test token attribution against a per-character reference, and cross-check the tokenizers."""

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, when

from panelcast.llm import jobs
from panelcast.llm.tables import read_corpus_table
from panelcast.llm.token_counts import (
    BoundaryRule,
    attribute_tokens,
    count_tokens,
    concat_fields_with_sections,
    prose_sections,
    section,
)
from panelcast.llm.tokenizer_files import TokenizerFile
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    to_sorted_tuples,
)

SECTIONS = st.fixed_dictionaries(
    {
        "name": st.sampled_from("abc"),
        "start": st.integers(-2, 30),
        "end": st.integers(-2, 40),
    }
)


def tokenizer(name="byte_bpe_50k.tiktoken"):
    return TokenizerFile.read(f"{os.environ['TOKENIZER_DIR']}/{name}")


@settings(deadline=None, derandomize=True, database=None, max_examples=400)
@given(
    st.lists(st.integers(1, 6), max_size=10),
    st.lists(SECTIONS, max_size=5),
    st.sampled_from(BoundaryRule),
)
def test_interval_join_matches_per_character_reference(widths, sections, rule):
    ends = np.cumsum(np.array(widths, int))
    starts = ends - np.array(widths, int)
    expected = {s["name"]: 0 for s in sections}
    overlap_counts = Counter()
    for start, end in zip(starts, ends):
        section_chars = [
            [i for i in range(start, end) if s["start"] <= i < s["end"]]
            for s in sections
        ]
        overlaps = [
            (s["name"], chars) for s, chars in zip(sections, section_chars) if chars
        ]
        overlap_counts[min(len(overlaps), 2)] += 1
        if rule != "proportional":
            overlaps = sorted(
                overlaps, key=lambda x: x[1][0] if rule == "first" else -len(x[1])
            )[:1]
        for name, chars in overlaps:
            expected[name] += len(chars) / sum(
                len(positions) for _, positions in overlaps
            )
    actual = attribute_tokens(starts, ends, sections, rule)
    assert actual.pop("section_tokens") == pytest.approx(expected)
    assert actual == {
        "n_tokens": len(widths),
        "n_crossing": overlap_counts[2],
        "n_outside": overlap_counts[0],
    }


def test_tiktoken_and_json_formats_produce_same_offsets():
    encode_tiktoken = tokenizer().encoder()
    encode_json = tokenizer("byte_bpe_50k.json").encoder()
    whitespace_texts = [
        f"a{' ' * n}b{chr(10) * n}" for n in (1, 2, 63, 64, 65, 66, 128, 129)
    ]
    for text in [
        *filter(None, EDGE_CASE_TEXTS),
        *whitespace_texts,
        "",
        "it's <|endoftext|>",
    ]:
        assert np.array_equal(encode_tiktoken(text), encode_json(text))
    assert encode_tiktoken(" " * 2_000_000 + "x")[1][-1] == 2_000_001


@pytest.mark.parametrize(
    "name", ["byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_tokens_of_concatenated_text_are_attributed_to_fields(spark, name):
    rows = [(1, "🦩🦩", None, "plain words here")]
    fields_df = spark.createDataFrame(
        rows, "doc_id int, title string, note string, body string"
    )
    text, sections = concat_fields_with_sections(["title", "note", "body"])
    row = count_tokens(
        fields_df, sections, tokenizer(name), "proportional", text
    ).first()
    assert (row.section_tokens["note"], row.section_tokens["body"]) in [(0, 3), (0, 4)]
    assert sum(row.section_tokens.values()) + row.n_outside == row.n_tokens
    assert row.n_tokens == len(tokenizer(name).encoder()("🦩🦩\n\nplain words here")[0])
    assert row.section_tokens["title"] == len(tokenizer(name).encoder()("🦩🦩")[0])


@pytest.mark.parametrize(
    "rule, lead", [("first", 3), ("majority", 2), ("proportional", 2.25)]
)
def test_token_spanning_sections_follows_boundary_rule(spark, rule, lead):
    documents_df = make_documents_df(spark, ["Hello. The end\nof it"])
    row = count_tokens(documents_df, prose_sections("text"), tokenizer(), rule).first()
    assert (row.n_tokens, row.n_crossing) == (7, 1)
    assert row.section_tokens == {"lead": lead, "body": 5 - lead, "closing": 2}


def test_sections_are_measured_in_code_points(spark):
    (sections,) = (
        make_documents_df(spark, ["🦩🦩. 🦩\n🦩"])
        .select(prose_sections("text"))
        .first()
    )
    assert sections == [("lead", 0, 4), ("body", 4, 6), ("closing", 6, 7)]


def test_handles_edge_case_rows_and_empty_input(odd, empty):
    encode = tokenizer().encoder()
    expected = to_sorted_tuples(
        (row[0], len(encode(row[1] or "")[0])) for row in EDGE_CASE_ROWS
    )
    actual = count_tokens(odd, prose_sections("text"), tokenizer()).collect()
    assert (
        to_sorted_tuples(
            (row.doc_id, int(sum(row.section_tokens.values()))) for row in actual
        )
        == expected
    )
    invalid_sections = when(
        col("doc_id") > 2, array(section("a", lit(0), lit(None)), lit(None))
    )
    unattributed_df = count_tokens(odd, invalid_sections, tokenizer()).select(
        "doc_id", "n_outside"
    )
    assert to_sorted_tuples(unattributed_df.collect()) == expected
    assert count_tokens(empty, prose_sections("text"), tokenizer()).count() == 0


def test_job_counts_match_independent_tokenizer_library(spark, sample_dir):
    encode = tokenizer("byte_bpe_50k.json").encoder()
    documents_df = read_corpus_table(spark, sample_dir, "documents")
    for row in (
        jobs.token_counts(spark, sample_dir).join(documents_df, "doc_id").collect()
    ):
        section_total = row.lead_tokens + row.body_tokens + row.closing_tokens
        assert row.n_tokens == section_total == len(encode(row.text)[0])
