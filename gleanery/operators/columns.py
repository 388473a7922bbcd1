"""Helpers for adding expensive columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown on them. Intended for expensive expressions.

    Spark pushes a filter below a projection by inlining the projected expression, once per reference.
    It does not do this through a generator, so these columns are evaluated once per row. Filters on
    other columns are still pushed down to the scan. The given columns come last in the result.
    """
    passthrough_cols = [f"`{name}`" for name in df.columns if name not in columns]
    return df.withColumns(dict(columns)).selectExpr(
        *passthrough_cols, f"inline(array(struct({', '.join(columns)})))"
    )
