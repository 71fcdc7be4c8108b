"""Numerical routines with no built-in Spark equivalent, vectorised over one Arrow batch.

Kernels only perform estimation. Building, differencing and partitioning series, and scoring and
ranking the results, is done with DataFrames in ``operators`` and ``models``.
"""
