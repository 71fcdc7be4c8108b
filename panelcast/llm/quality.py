"""Quality filtering: document-level text statistics evaluated by a learned decision list.

Statistics and rules are computed with built-in expressions only, and need no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    expr,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    split,
    struct,
)

from panelcast.llm.decision_lists import (
    DecisionList,
    LabelledExample,
    learn_decision_list,
)
from panelcast.llm.frames import sample_labelled_texts
from panelcast.llm.words import WORD_PATTERN, or_empty, words
from panelcast.operators.columns import with_columns, with_column_once

# Applies regardless of learned rules: reject texts with too few words or too much repetition.
BASE_FAILURE_PREDICATE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
WINDOW_WORDS = 5
# Captures a window in a lookahead but consumes only one word, which is faster than slicing arrays.
WINDOW_PATTERN = f" (?=({' '.join(['[^ ]++'] * WINDOW_WORDS)}))[^ ]++"

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
    "n_marks": "[!?]",
}

# Features available to the learned rules.
STATISTICS = {
    "word_total": "double(n_words)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "exclamation_share": "n_marks / greatest(word_chars, 1)",
    # Herdan's C: unlike the type-token ratio, it barely decreases as a text gets longer.
    "vocabulary_richness": "ln(n_distinct_words + 2) / ln(n_words + 2)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
}


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    min_precision: float = 0.8,
    min_support: int = 2,
    seed: int = 0,
) -> DecisionList:
    """Learn rejection rules from at most ``max_labelled`` rows of ``labels``.

    ``labels`` has ``doc_id`` and ``quality``, which is 0 for a bad text. Null labels and labels
    without a matching document are ignored, and duplicate rows count once. The list is empty unless
    there are both good and bad examples. A rule must cover at least ``min_support`` bad examples
    and 0.1% of the sample. Texts that ``BASE_FAILURE_PREDICATE`` already rejects are excluded, as
    widening the rules to cover them would risk rejecting long, clean texts.
    """
    valid_labels = labels.select("doc_id", (col("quality") == 0).alias("bad")).dropna()
    features = _with_statistics(
        sample_labelled_texts(documents, valid_labels, max_labelled, seed)
    )
    base_passed = features.filter(f"NOT ({BASE_FAILURE_PREDICATE})")
    sample = sorted(base_passed.select("doc_id", "bad", *STATISTICS).collect())
    examples = [
        LabelledExample(dict(zip(STATISTICS, values)), is_bad)
        for _, is_bad, *values in sample
    ]
    return learn_decision_list(
        examples, min_precision, max(min_support, len(examples) // 1000)
    )


def evaluate_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and the violated ``rule``.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts the words in five-word windows that occur more than once. Texts are
    never truncated; a null or empty text has no words and fails. Rows are evaluated independently,
    so null ids and duplicate rows pass through, and empty input gives empty output.
    """
    flagged = _with_quality_flags(documents.select("doc_id", "text"), rules)
    return flagged.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rule")


def drop_low_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, with all their columns."""
    flagged = _with_quality_flags(
        documents.select("text", struct("*").alias("row")), rules
    )
    return flagged.filter("kept").select("row.*")


def _with_quality_flags(texts: DataFrame, rules: DecisionList) -> DataFrame:
    flagged = with_columns(
        _with_statistics(texts),
        base_failed=BASE_FAILURE_PREDICATE,
        rule=rules.first_match(),
    )
    return with_columns(flagged, kept="NOT base_failed AND rule IS NULL")


def _with_statistics(texts: DataFrame) -> DataFrame:
    text = or_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Most characters belong to no counted class, so strip them once before the per-class counts.
    stripped_text = regexp_replace(text, "[a-z ,.]++", "")
    tokenised = _with_repeat_starts(
        with_columns(texts, words=words(text), lines=lines, notable=stripped_text)
    )
    counts = {
        "n_words": size("words"),
        "n_distinct_words": size(array_distinct("words")),
        "word_chars": length(concat_ws("", "words")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_covered_words("repeat_starts"),
    }
    for name, pattern in CHARACTER_CLASSES.items():
        counts[name] = regexp_count("notable", lit(pattern))
    counts_struct = struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )
    with_counts = with_column_once(tokenised, "counts", counts_struct).select(
        *texts.columns, "counts.*"
    )
    return with_columns(with_counts, **STATISTICS)


def _with_repeat_starts(df: DataFrame) -> DataFrame:
    """Add the ascending positions in ``words`` at which a repeated window starts.

    Sorting makes equal windows adjacent, so the cost stays near linear. Most texts have no repeated
    window, which a hash-based distinct check detects without sorting.
    """
    expressions = {
        "windows": f"regexp_extract_all(concat_ws(' ', '', words), '{WINDOW_PATTERN}', 1)",
        "ordered": """if(
            size(array_distinct(windows)) = size(windows),
            array(),
            sort_array(transform(windows, (phrase, i) -> struct(phrase, i AS start))))""",
        "repeat_starts": """sort_array(filter(
            ordered,
            (one, i) -> one.phrase = get(ordered, i - 1).phrase
                OR one.phrase = get(ordered, i + 1).phrase).start)""",
    }
    for name, expression in expressions.items():
        df = df.withColumn(name, expr(expression))
    return df


def _count_covered_words(starts_col: str) -> Column:
    """Count the words covered by the windows in ``starts_col``, counting overlaps only once."""
    increments = f"transform({starts_col}, (at, i) -> least(get({starts_col}, i + 1) - at, {WINDOW_WORDS}))"
    return expr(f"aggregate({increments}, 0, (total, more) -> total + more)")
