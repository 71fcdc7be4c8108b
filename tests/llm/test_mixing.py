"""Test source mixing against reference Sainte-Lague apportionment and budget redistribution."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from panelcast.llm import jobs, mixing
from panelcast.llm.mixing import (
    MixPlan,
    mix_sources,
    select_mixed_documents,
    allocate_sainte_lague,
    count_sampled_tokens,
)
from panelcast.llm.words import word_count
from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples, split_words


def reference_targets(totals, budget=1.5, epochs=2):
    names = sorted(totals, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while weights:
        rate = (budget * sum(totals.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name for name in weights if rate * weights[name] > epochs * totals[name]
        ]
        for name in capped or list(weights):
            targets[name] = min(rate * weights.pop(name), epochs * totals[name])
    return targets


def sum_by_key(rows, key, value):
    totals = Counter()
    for row in rows:
        totals[key(row)] += value(row)
    return dict(totals)


@pytest.fixture(scope="module")
def sizes(spark):
    rng = random.Random(0)
    sources = ["hot"] * 8 + ["Z", "a", "a", "é", None, None]
    rows = [(i, rng.choice(sources), rng.randrange(300)) for i in range(900)] + [
        (900, "tiny", 4000)
    ]
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


@pytest.mark.parametrize("votes", [(53, 24, 23, 1, 27), (1, 1, 1, 1), (1000, *[3] * 8)])
def test_quotas_match_sequential_sainte_lague_allocation(spark, votes):
    seat_counts = [0] * len(votes)
    expected = Counter()
    for seat in range(103):
        winner = max(
            range(len(votes)), key=lambda i: Fraction(votes[i], 2 * seat_counts[i] + 1)
        )
        seat_counts[winner] += 1
        expected[seat // 10, str(winner)] += 1
    rows = [(str(i), vote / sum(votes)) for i, vote in enumerate(votes)]
    quotas_df = allocate_sainte_lague(
        spark.createDataFrame(rows, "source string, share double"), len(votes), 103, 10
    )
    assert {
        (row.shard, row.source): row.blocks for row in quotas_df.collect()
    } == expected


def test_shards_meet_quotas_and_are_deterministic_per_seed(sizes):
    plan = MixPlan(block_tokens=32, shard_tokens=8192)
    weights_df = jobs.assign_cyclic_weights(sizes)
    mix = mix_sources(sizes, weights_df, plan)
    pieces = mix.pieces.collect()
    shard_totals = sum_by_key(
        pieces, lambda row: (row.shard, row.source), lambda row: row.tokens
    )
    targets = {row.source: int(row.target + 0.5) for row in mix.sources.collect()}
    for quota in mix.quotas.collect():
        remaining = targets[quota.source] - 32 * quota.first_block
        assert shard_totals.pop((quota.shard, quota.source), 0) == min(
            32 * quota.blocks, remaining
        )
    assert not shard_totals
    tokens = [(p.doc_id, p.epoch, p.start + i) for p in pieces for i in range(p.tokens)]
    assert len(tokens) == len(set(tokens)) and all(
        p.start + p.tokens <= p.size for p in pieces
    )

    repartitioned = mix_sources(sizes.repartition(7), weights_df, plan).pieces.collect()
    reseeded = mix_sources(
        sizes, weights_df, MixPlan(1.5, 2, 32, 8192, seed=1)
    ).pieces.collect()
    assert (
        to_sorted_tuples(pieces)
        == to_sorted_tuples(repartitioned)
        != to_sorted_tuples(reseeded)
    )


def test_large_budget_exhausts_only_sources_with_positive_weight(spark, sizes):
    weights_df = spark.createDataFrame(
        [("hot", 1), ("a", 0), ("Z", -1), (None, 2)], "source string, weight int"
    )
    mix = mix_sources(
        sizes, weights_df, MixPlan(budget=9, max_epochs=3, block_tokens=1)
    )
    for row in count_sampled_tokens(mix).collect():
        assert row.taken == (3 * row.size if row.source in ("hot", None) else 0)


def test_falls_back_to_salted_join_above_broadcast_threshold(
    sizes, monkeypatch, capsys
):
    def run_mixing():
        sampled_df = count_sampled_tokens(
            mix_sources(sizes, jobs.assign_cyclic_weights(sizes))
        )
        sampled_df.explain()
        return to_sorted_tuples(sampled_df.collect()), "salt" in capsys.readouterr().out

    rows, is_salted = run_mixing()
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(mixing, "CLAIMS_PER_RUN", 2)
    assert not is_salted and run_mixing() == (rows, True)


def test_tiny_source_gets_one_partial_block_without_affecting_others(spark):
    rows = [(i, "large", 4000) for i in range(50)] + [(50, "tiny", 50)]
    sizes_df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mix = mix_sources(sizes_df, jobs.assign_cyclic_weights(sizes_df))
    assert {row.source: row.blocks for row in mix.quotas.collect()} == {
        "large": 147,
        "tiny": 1,
    }
    assert count_sampled_tokens(mix).filter("source = 'tiny'").first().taken == 100


def test_duplicate_rows_and_ids_are_sampled_separately(spark):
    rows = [(0, "a", 100)] * 20 + [
        (0, "b", 70),
        (0, "b", 30),
        (None, "b", 900),
        (1, "c", 2000),
    ]
    sizes_df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    actual = count_sampled_tokens(
        mix_sources(sizes_df, jobs.assign_cyclic_weights(sizes_df))
    ).collect()
    assert len(actual) == len(rows) and all(row.taken <= 2 * row.size for row in actual)
    sampled_tokens = sum_by_key(actual, lambda row: row.source, lambda row: row.taken)
    assert sampled_tokens == pytest.approx(
        reference_targets({"a": 2000, "b": 1000, "c": 2000}), abs=0.5
    )


def test_handles_edge_case_rows_and_empty_input(odd, empty):
    mix = mix_sources(jobs.compute_document_sizes(odd), jobs.assign_cyclic_weights(odd))
    size_col = word_count("text")
    totals = sum_by_key(
        EDGE_CASE_ROWS, lambda row: row[3], lambda row: len(split_words(row[1]))
    )
    targets = {row.source: row.target for row in mix.sources.collect()}
    assert targets == pytest.approx(reference_targets(totals))
    sampled = count_sampled_tokens(mix).collect()
    assert len(sampled) == len(EDGE_CASE_ROWS) and all(
        row.taken <= 2 * row.size for row in sampled
    )
    epochs = sum_by_key(
        sampled, lambda row: row.doc_id, lambda r: int(r.taken / max(r.size, 1) + 0.5)
    )
    row_counts = Counter(
        map(tuple, select_mixed_documents(odd, size_col, mix).collect())
    )
    assert all(row_counts[tuple(row)] == epochs[row.doc_id] for row in odd.collect())

    empty_mix = mix_sources(
        jobs.compute_document_sizes(empty), jobs.assign_cyclic_weights(empty)
    )
    assert (
        empty_mix.pieces.count()
        == select_mixed_documents(empty, size_col, empty_mix).count()
        == 0
    )


def test_job_meets_token_targets(spark, sample_dir):
    rows = jobs.source_mixing(spark, sample_dir).collect()
    totals = sum_by_key(rows, lambda row: row.source, lambda row: row.size)
    targets = reference_targets(totals)
    assert sum_by_key(
        rows, lambda row: row.source, lambda row: row.taken
    ) == pytest.approx(targets, rel=0.005)
    for row in rows:
        assert (row.source_size, row.target) == pytest.approx(
            (totals[row.source], targets[row.source])
        )
        assert row.taken <= 2 * row.size
