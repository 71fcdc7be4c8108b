"""Test CSV splitting and cell parsing against Python's built-in parsers."""

import csv
import io
import random

from pyspark.sql.functions import col, concat, lit, transform

from panelcast.functions import cells, csv_text
from panelcast.functions.weeks import parse_date_label
from tests.plain import tables


def make_corrupted_texts(tokens, count, max_tokens):
    """Generate deliberately malformed test strings by randomly concatenating ``tokens``."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def evaluate_expression(spark, texts, expression):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(expression(col("text"))).collect()]


def parse(text):
    def parse_fields(line):
        return transform(csv_text.split_fields(line), csv_text.unquote)

    return transform(csv_text.split_lines(text), parse_fields)


def reference_parse_csv(text):
    return [line for line in csv.reader(io.StringIO(text, newline="")) if line]


def test_lines_and_fields_match_csv_module(spark):
    texts = make_corrupted_texts(
        ["a", " ", ",", ",", '"', '""', "\n", "\r\n", "\\", "\x85"], 4000, 14
    )
    balanced_texts = [
        text for text in texts if reference_parse_csv(text + "\nend")[-1] == ["end"]
    ]
    assert evaluate_expression(spark, balanced_texts, parse) == [
        reference_parse_csv(text) for text in balanced_texts
    ]


def test_unclosed_quote_and_lone_carriage_return_are_treated_as_literals(spark):
    assert evaluate_expression(spark, ['a,"b\n1\r2,3\n'], parse) == [
        [["a", '"b'], ["1\r2", "3"]]
    ]


def test_wide_lines_and_long_fields_are_parsed_without_truncation(spark):
    (lines,) = evaluate_expression(
        spark, ['"1,0",' * 100_000 + '"' + 'a""' * 100_000 + '"'], parse
    )
    assert lines == [["1,0"] * 100_000 + ['a"' * 100_000]]


def test_quoting_round_trips(spark):
    texts = make_corrupted_texts(["a", ",", '"', "\n", "\r", " "], 500, 6)
    parsed = evaluate_expression(
        spark,
        texts,
        lambda text: parse(concat(lit("x,"), csv_text.quote_if_needed(text))),
    )
    assert parsed == [[["x", text]] for text in texts]


def test_number_parsing_matches_python_reference(spark):
    texts = make_corrupted_texts(
        [*"0119..,e+-d_", "..", *tables.WHITESPACE[::5], "\u200b"], 6000, 6
    )
    for parse_number, normalize in (cells.typed_number, tables.cleaned), (
        cells.plain_number,
        tables.stripped,
    ):
        assert evaluate_expression(spark, texts, parse_number) == [
            tables.number(normalize(text)) for text in texts
        ]


def test_date_label_parsing_matches_python_reference(spark):
    years = ("0001", "1582", "1900", "2000", "2021", "9999")
    texts = [f"{d}-{m:02d}-{y}" for d in range(33) for m in range(14) for y in years]
    texts += [f"{space}1-3-2020{space}" for space in tables.WHITESPACE + "\u200b\x1f"]
    actual = evaluate_expression(
        spark, texts, lambda text: parse_date_label(text).cast("string")
    )
    assert actual == [day and day.isoformat() for day in map(tables.label_date, texts)]
