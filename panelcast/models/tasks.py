"""Run numerical kernels on the executors, one Arrow batch of series at a time."""

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.types import ArrayType, DoubleType

DOUBLE_ARRAY_TYPE = ArrayType(DoubleType())

# Pickle kernels by value so that executors need NumPy and Arrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules["panelcast"])


def apply_batch_kernel(
    kernel: Callable[..., pa.Array], series: Column, *params: object
) -> Column:
    """Apply ``kernel`` to ``series`` and ``params`` as an Arrow UDF returning arrays of doubles."""
    # Kernels are deterministic, but marking the UDF nondeterministic stops the optimiser from
    # duplicating the fit in every filter and projection that uses its result.
    udf = arrow_udf(kernel, DOUBLE_ARRAY_TYPE).asNondeterministic()
    return udf(series, *map(lit, params))
