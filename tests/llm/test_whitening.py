"""Test embedding whitening against a singular value decomposition of the full dataset."""

from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from panelcast.llm import jobs
from panelcast.llm.whitening import whiten_embeddings

SCHEMA = "vec_id bigint, embedding array<double>"
DISTINCT_VECTORS = np.random.default_rng(0).normal(size=(60, 6)) @ np.triu(
    np.ones((6, 6))
)
INVALID_VECTORS = [
    None,
    [],
    [1.0],
    *([value, *[0.0] * 5] for value in (None, nan, inf, -inf)),
]


def make_embeddings_df(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), SCHEMA).repartition(4)


def reference_whitening(train_vectors, vectors, n_components):
    _, singular_values, axes = np.linalg.svd(
        train_vectors - train_vectors.mean(axis=0), full_matrices=False
    )
    whitened = (
        (vectors - train_vectors.mean(axis=0))
        @ axes.T
        / singular_values
        * len(train_vectors) ** 0.5
    )
    return (
        whitened[:, :n_components],
        (singular_values**2 / (singular_values**2).sum())[:n_components],
    )


def assert_close_up_to_sign(actual, expected):
    signs = np.sign((actual * expected).sum(axis=0))
    np.testing.assert_allclose(actual * signs, expected, atol=1e-6)


def run_whitening_job(spark, folder, vectors):
    make_embeddings_df(spark, vectors).write.mode("overwrite").parquet(
        f"{folder}/embeddings.parquet"
    )
    return sorted(jobs.embedding_whitening(spark, str(folder)).collect())


@pytest.mark.parametrize("count_copies", [True, False])
def test_duplicate_weighting_matches_svd_with_large_offset(spark, count_copies):
    vectors = (
        np.vstack([DISTINCT_VECTORS, np.repeat(DISTINCT_VECTORS[:2], [40, 3], axis=0)])
        + 1e8
    )
    result = whiten_embeddings(
        make_embeddings_df(spark, vectors.tolist()), 4, count_copies
    )
    expected, explained = reference_whitening(
        vectors if count_copies else vectors[:60], vectors, 4
    )
    actual = np.array([row.whitened for row in sorted(result.rows.collect())])
    assert_close_up_to_sign(actual, expected)
    assert result.model.explained == pytest.approx(explained)
    assert result.distinct.count() == 60 and result.identity_error < 1e-9


def test_component_signs_are_independent_of_partitioning(spark):
    embeddings_df = make_embeddings_df(spark, DISTINCT_VECTORS.tolist())
    axes, coalesced_axes = (
        whiten_embeddings(df).model.axes
        for df in (embeddings_df, embeddings_df.coalesce(1))
    )
    np.testing.assert_allclose(axes, coalesced_axes, atol=1e-10)


def test_invalid_vectors_pass_through_and_are_excluded_from_fit(spark):
    vectors = [*DISTINCT_VECTORS.tolist(), [0.0] * 6, [-0.0] * 6]
    embeddings_df = make_embeddings_df(spark, vectors + INVALID_VECTORS).withColumn(
        "vec_id", expr("nullif(vec_id % 9, 0)")
    )
    conflicting_cols = {
        name: lit(name) for name in ("digest", "salt", "salts", "weight", "whitened")
    }
    result = whiten_embeddings(embeddings_df.withColumns(conflicting_cols))
    rows = result.rows.collect()
    valid_rows = [row for row in rows if row.whitened is not None]
    assert (len(rows), len(valid_rows), result.distinct.count()) == (
        62 + len(INVALID_VECTORS),
        62,
        61,
    )
    expected = reference_whitening(
        np.array(vectors), np.array([row.embedding for row in valid_rows]), 6
    )[0]
    assert_close_up_to_sign(np.array([row.whitened for row in valid_rows]), expected)


@pytest.mark.parametrize("distinct", [0, 1, 3])
def test_drops_zero_variance_components(spark, distinct):
    result = whiten_embeddings(
        make_embeddings_df(spark, DISTINCT_VECTORS[:distinct].tolist() * 7)
    )
    assert [len(row.whitened) for row in result.rows.collect()] == [
        distinct - 1
    ] * 7 * distinct
    assert result.identity_error < 1e-9


def test_job_returns_null_for_zero_variance_components_and_overflow(spark, tmp_path):
    rows = run_whitening_job(
        spark, tmp_path, [[0.0, 1.0], [1.0, 1.0], [1e30, 0.0], [nan, 0.0], None]
    )
    assert [row[:6] for row in rows] == [
        (0, 1, 2, 4096, -1.0, 1.0),
        (0, 2, 2, 4096, None, 0.0),
        (1, 1, 2, 4096, 1.0, 1.0),
        (1, 2, 2, 4096, None, 0.0),
    ]
    assert [
        row.deviation for row in run_whitening_job(spark, tmp_path, [[0.0], [1e9]])
    ] == [None, None]
    assert run_whitening_job(spark, tmp_path, []) == []


def test_job_matches_numpy_reference(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    x = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    expected, explained = reference_whitening(x, x, 32)
    actual = (
        jobs.embedding_whitening(spark, sample_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    columns = {
        name: actual[name].to_numpy().reshape(len(x), 32)
        for name in actual.column_names
    }
    assert_close_up_to_sign(columns["whitened"], expected)
    assert (
        columns["deviation"].T == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (columns["n"] == len(x)).all() and (
        columns["component"] == np.arange(1, 33)
    ).all()
    assert (
        np.allclose(columns["explained"], explained)
        and columns["identity_error"].max() < 1e-9
    )
