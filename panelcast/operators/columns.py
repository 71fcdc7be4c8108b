"""Helpers for adding columns to a DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr

from panelcast.functions.arrays import Sql


def with_columns(rows: DataFrame, **columns: Column | Sql) -> DataFrame:
    """Add or replace columns, given as Column expressions or SQL strings."""
    return rows.withColumns(
        {name: _to_column(value) for name, value in columns.items()}
    )


def with_column_once(rows: DataFrame, name: str, value: Column | Sql) -> DataFrame:
    """Add an expensive column without re-evaluating it in downstream filters.

    Predicate pushdown inlines a projection into every filter on it, but not a generator's output.
    """
    return rows.withColumn(name, explode(array(_to_column(value))))


def unnest(
    rows: DataFrame,
    index_col: str,
    start: Sql | int,
    *array_cols: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Zip and explode ``array_cols`` into rows, numbered from ``start`` in ``index_col``."""
    passthrough_cols = [
        f"`{name}`" for name in rows.columns if name not in (index_col, *array_cols)
    ]
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    explode_expr = (
        f"{explode_fn}(arrays_zip({', '.join(array_cols)})) AS (element_no, element)"
    )
    index_expr = f"{start} + element_no AS {index_col}"
    return rows.selectExpr("*", explode_expr).selectExpr(
        *passthrough_cols, index_expr, "element.*"
    )


def _to_column(value: Column | Sql) -> Column:
    return expr(value) if isinstance(value, str) else value
