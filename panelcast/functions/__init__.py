"""Expressions composed from Spark's built-in functions, with no per-row Python UDFs."""
