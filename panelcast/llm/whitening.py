"""PCA whitening of embeddings, computed once per distinct vector.

Vectors are deduplicated first. Each distinct vector contributes to the covariance with a weight, is
whitened once, and is joined back to its rows. The driver only collects aggregates whose size
depends on the embedding dimension.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    collect_set,
    count,
    explode,
    forall,
    lit,
    max_by,
    pmod,
    sha2,
    struct,
    transform,
    unhex,
    xxhash64,
)

from panelcast.functions.numbers import is_finite
from panelcast.operators.partitioning import NUM_SALTS
from panelcast.sources.outputs import materialise

# Components below this fraction of the largest variance are treated as rounding error.
MIN_VARIANCE_RATIO = 1e-11


@dataclass(frozen=True, eq=False)
class WhiteningTransform:
    """A fitted ``mean``, unit eigenvectors (the columns of ``axes``) and their ``variances``."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ (self.axes / np.sqrt(self.variances))


class WhiteningResult(NamedTuple):
    """``rows`` has ``vec_id``, ``embedding`` and ``whitened`` for every input row. ``distinct`` has
    each ``embedding`` used in the fit, with its ``weight``. ``identity_error`` is the maximum absolute
    difference between the whitened vectors' empirical covariance and the identity matrix.
    """

    rows: DataFrame
    distinct: DataFrame
    model: WhiteningTransform
    identity_error: float


def whiten_embeddings(
    embeddings: DataFrame, components: int = 32, count_duplicates: bool = True
) -> WhiteningResult:
    """Project each ``embedding`` onto the top principal ``components``, scaled to unit variance.

    With ``count_duplicates``, vectors are weighted by frequency. Otherwise each distinct vector has
    weight 1, so duplicates cannot bias the fit. Covariances are normalised by the total weight.

    The dimension is the most frequent vector length, with ties going to the longest. Vectors that
    are null, empty, of another length, or contain a null or non-finite element are excluded from the
    fit and get a null ``whitened``. Zero-variance components are dropped, so rank-deficient input
    yields fewer components. Each axis is signed so that its largest-magnitude element is positive,
    and the order of components with equal variance is unspecified. Null and duplicate IDs are
    preserved, and empty input produces empty output.
    """
    if components < 1:
        raise ValueError(f"components must be at least 1, got {components}")
    salt = pmod(xxhash64("vec_id"), lit(NUM_SALTS)).cast("smallint").alias("salt")
    salted_df = embeddings.select(
        "vec_id", "embedding", _vector_digest("embedding").alias("digest"), salt
    )
    is_valid = forall(
        "embedding", lambda x: x.isNotNull() & is_finite(x.cast("double"))
    )
    grouped = salted_df.filter(is_valid & (array_size("embedding") > 0)).groupBy(
        "digest", "embedding"
    )
    weight = count("*") if count_duplicates else lit(1).cast("bigint")
    distinct_df = materialise(
        grouped.agg(weight.alias("weight"), collect_set("salt").alias("salts"))
    )

    lengths_df = distinct_df.groupBy(array_size("embedding").alias("length")).sum(
        "weight"
    )
    dim = (
        lengths_df.agg(max_by("length", struct("sum(weight)", "length"))).first()[0]
        or 0
    )
    distinct_df = distinct_df.filter(array_size("embedding") == dim)
    model = principal_axes(*weighted_moments(distinct_df, "embedding", dim), components)

    whiten_udf = arrow_udf(
        lambda vectors: _to_list_array(model.apply(_to_matrix(vectors))),
        "array<double>",
    )
    whitened_df = distinct_df.withColumn("whitened", whiten_udf("embedding")).drop(
        "embedding"
    )
    whitened_df = materialise(whitened_df)
    rank = len(model.variances)
    error = np.abs(
        weighted_moments(whitened_df, "whitened", rank)[1] - np.eye(rank)
    ).max(initial=0)

    # Replicate each vector across its rows' salts so that frequent vectors do not skew the join.
    replicated_df = whitened_df.select(
        "digest", explode("salts").alias("salt"), "whitened"
    )
    joined_df = salted_df.join(replicated_df, ["digest", "salt"], "left").drop(
        "digest", "salt"
    )
    return WhiteningResult(
        joined_df, distinct_df.select("embedding", "weight"), model, float(error)
    )


def weighted_moments(
    df: DataFrame, column: str, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance weighted by ``weight``, centring before multiplying."""

    def weighted_sums(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.append(weights @ vectors, weights.sum())

    def scatter_matrix(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = vectors - mean
        return (centred.T * weights) @ centred

    weighted_df = df.select(column, "weight")
    sums = _sum_over_batches(weighted_df, weighted_sums, (dim + 1,))
    total_weight = max(sums[-1], 1)
    mean = sums[:-1] / total_weight
    return (
        mean,
        _sum_over_batches(weighted_df, scatter_matrix, (dim, dim)) / total_weight,
    )


def principal_axes(
    mean: np.ndarray, covariance: np.ndarray, components: int
) -> WhiteningTransform:
    variances, axes = (
        part[..., ::-1][..., :components] for part in np.linalg.eigh(covariance)
    )
    # Centring introduces rounding errors of about one ULP of the mean.
    noise_floor = np.square(8 * np.spacing(mean)).sum()
    retained = variances > max(
        MIN_VARIANCE_RATIO * variances.max(initial=0), noise_floor
    )
    signs = np.where(axes.max(axis=0, initial=0) >= -axes.min(axis=0, initial=0), 1, -1)
    return WhiteningTransform(
        mean,
        (axes * signs)[:, retained],
        variances[retained],
        float(covariance.trace()),
    )


def _sum_over_batches(
    weighted_df: DataFrame,
    batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    shape: tuple,
) -> np.ndarray:
    """Sum ``batch_fn`` over all batches, first per partition and then element-wise in Spark."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for vectors, weights in (batch.columns for batch in batches if len(batch)):
            total += batch_fn(
                _to_matrix(vectors), weights.to_numpy().astype(np.float64)
            )
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "value": total.ravel()[indices]})

    partial_sums_df = weighted_df.mapInArrow(sum_partition, "cell bigint, value double")
    indices, values = partial_sums_df.groupBy("cell").sum("value").toArrow().columns
    totals = np.zeros(prod(shape))
    totals[indices.to_numpy()] = values.to_numpy()
    return totals.reshape(shape)


def _vector_digest(column: str) -> Column:
    """Hash a vector column. Adding zero normalises -0.0 to 0.0, so equal vectors hash equally."""
    serialised = transform(column, lambda x: x + 0).cast("string")
    return unhex(sha2(serialised, 256))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    values = vectors.flatten().cast(pa.float64(), safe=False).to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
