"""Helpers for handling NaN and infinite values."""

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl


def is_finite(value: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < inf


def finite_or_null(value: Column) -> Column:
    # Modulo infinity preserves finite values and maps infinite ones to NaN. Unlike a conditional,
    # it references the value only once, so an expensive expression is not evaluated twice.
    return nanvl(value % inf, lit(None))
