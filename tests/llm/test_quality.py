"""Test quality statistics against a Python reference, and learned rules on held-out labels."""

import random
import re
from collections import Counter
from math import log2

import pytest
from pyspark.sql.functions import lit

from panelcast.llm.decision_lists import (
    Condition,
    DecisionList,
    LabelledExample,
    Rule,
    grow_rule,
    learn_decision_list,
    prune_rule,
)
from panelcast.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from panelcast.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
    split_words,
)


def reference_quality_result(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    base_failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return doc_id, *counts, base_failed, not base_failed, None


def test_statistics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "A\t", "#|", "\n", " \n", "é\r\n"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in list(range(60)) * 4]
    ngram = "v w x y z "
    texts += [ngram + generate_text(1, size) + " " + ngram for size in (39, 40, 41)]
    actual = evaluate_quality(make_documents_df(spark, texts), DecisionList()).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_quality_result(*row) for row in enumerate(texts)
    )


def test_handles_edge_case_rows_and_empty_input(spark, odd, empty):
    labels_df = spark.createDataFrame(
        [(1, None), (None, 0), (9, 1), (9, 1), (99, 0)], "doc_id long, quality int"
    )
    rules = learn_quality_rules(odd, labels_df.withColumn("text", lit(1)))
    assert rules == learn_quality_rules(empty, labels_df.limit(0)) == DecisionList()
    expected = [reference_quality_result(*row[:2]) for row in EDGE_CASE_ROWS]
    assert to_sorted_tuples(evaluate_quality(odd, rules).collect()) == to_sorted_tuples(
        expected
    )
    passing_rows = [
        row for row in odd.collect() if reference_quality_result(*row[:2])[-2]
    ]
    assert to_sorted_tuples(drop_low_quality(odd, rules).collect()) == to_sorted_tuples(
        passing_rows
    )
    assert evaluate_quality(empty, rules).count() == 0


def test_learns_no_rules_for_texts_rejected_by_base_filter(spark):
    texts = [
        generate_text(i) if i % 2 else f"{generate_text(i, 40)} " * 3 for i in range(40)
    ]
    labels_df = spark.createDataFrame(
        [(i, i % 2) for i in range(40)], "doc_id long, quality int"
    )
    assert (
        learn_quality_rules(make_documents_df(spark, texts), labels_df)
        == DecisionList()
    )


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    rng = random.Random(1)

    def make_example(noise_rate):
        features = {name: rng.random() for name in "abcd"}
        is_bad = features["a"] > 0.8 or (features["b"] <= 0.3 and features["c"] > 0.6)
        return LabelledExample(features, is_bad != (rng.random() < noise_rate))

    rules = learn_decision_list(
        [make_example(0.03) for _ in range(3000)], 0.8, 10
    ).rules
    assert [sorted({c.statistic for c in rule.conditions}) for rule in rules[:2]] == [
        ["a"],
        ["b", "c"],
    ]
    holdout = [make_example(0) for _ in range(2000)]
    assert (
        sum(
            any(rule.covers(example) for rule in rules) == example.bad
            for example in holdout
        )
        > 1970
    )


@pytest.mark.parametrize("seed", range(5))
def test_each_grown_condition_maximises_foil_gain(seed):
    def foil_gain(condition):
        covered = [example.bad for example in examples if condition.holds(example)]
        base_rate = sum(example.bad for example in examples) / len(examples)
        return sum(covered) and sum(covered) * log2(
            sum(covered) / len(covered) / base_rate
        )

    rng = random.Random(seed)
    features = [{name: rng.randrange(8) for name in "abc"} for _ in range(150)]
    examples = [
        LabelledExample(row, rng.randrange(50) < row["a"] * row["b"])
        for row in features
    ]
    splits = [
        Condition(n, above, threshold)
        for n in "abc"
        for above in (True, False)
        for threshold in range(8)
    ]
    for condition in grow_rule(examples).conditions:
        assert foil_gain(condition) == pytest.approx(max(map(foil_gain, splits)))
        examples = list(filter(condition.holds, examples))
    assert max(map(foil_gain, splits)) <= 1e-9


def test_pruning_drops_conditions_unsupported_by_holdout_set():
    rule = Rule((Condition("a", True, 0.5), Condition("b", False, 0.5)))
    holdout = [
        LabelledExample({"a": a, "b": b}, a > 0.5) for a in (0, 1) for b in (0, 1)
    ]
    assert prune_rule(rule, holdout) == Rule(rule.conditions[:1])


def test_reports_first_matching_rule(spark):
    is_short = Condition("word_total", False, 20.5)
    has_capitals = Condition("capital_share", True, 1e-05)
    rules = DecisionList((Rule((is_short, has_capitals)), Rule((has_capitals,))))
    texts = [
        generate_text(0, 15).upper(),
        generate_text(0, 30).upper(),
        generate_text(0, 15),
    ]
    actual = (
        evaluate_quality(make_documents_df(spark, texts), rules)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.rule for row in actual] == [*map(str, rules.rules), None]
    assert [row.kept for row in actual] == [False, False, True]


def test_learned_rules_generalise_and_run_without_udfs_or_shuffles(
    spark, sample_dir, capsys
):
    documents_df, labels_df = (
        read_corpus_table(spark, sample_dir, t) for t in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(
        documents_df,
        learn_quality_rules(documents_df, labels_df.filter("doc_id % 3 > 0")),
    )
    holdout = evaluated_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id").collect()
    assert sum(row.kept == bool(row.quality) for row in holdout) >= 0.95 * len(holdout)
    assert any(row.rule and not row.base_failed for row in holdout)
    evaluated_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
