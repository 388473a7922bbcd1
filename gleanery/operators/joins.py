"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.operators.partitioning import is_hot_key, get_salt_bucket_count


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    is_hot: Column | None = None,
) -> DataFrame:
    """Join ``df`` many-to-one to ``lookup_df``, salting hot keys. ``how`` must be inner or left.

    Rows with a hot key are distributed across tasks by a hash of the ``spread_by`` columns, which must
    distinguish those rows. Only the lookup rows for hot keys are replicated. Unless ``is_hot`` is given,
    detecting hot keys takes an extra scan of ``df``, so materialize it first if it is expensive to compute.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how!r}")
    if is_hot is None:
        is_hot = is_hot_key(df, keys)
    n_salts = F.when(is_hot, get_salt_bucket_count(df)).otherwise(1)
    salted_df = df.withColumn("salt", F.pmod(F.hash(*spread_by), n_salts))
    salted_lookup_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(salted_lookup_df, [*keys, "salt"], how).drop("salt")


def forward_fill(
    df: DataFrame, keys: Sequence[str], step_col: str, until: Column, output_col: str
) -> DataFrame:
    """Repeat each row at every step until the next row for its key, like an as-of join against a regular grid.

    ``df`` must have at most one row per key and ``step_col`` (an integer or date), so the grid size bounds the
    rows per key. The last row of each key is filled through ``until``. The grid step is added as ``output_col``.
    """
    next_step = F.lead(step_col).over(Window.partitionBy(*keys).orderBy(step_col))
    spans = df.withColumn("last_step", F.coalesce(next_step - 1, until)).filter(
        f"{step_col} <= last_step"
    )
    return spans.withColumn(
        output_col, F.explode(F.sequence(step_col, "last_step"))
    ).drop("last_step")
