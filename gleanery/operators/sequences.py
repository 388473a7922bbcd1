"""Order-dependent operations for keys too large for a single window partition.

A plain window sends all rows of a key to one task. These operators first split each key's rows into
ordered slices, for example by hour. One window runs within each slice, and a second window over one
summary row per slice carries values across slice boundaries. Results are exact for any slicing.

``slice_no`` is an integer expression that must be non-decreasing in ``order_by`` order. Key and ordering
columns must not be null.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.functions.clock import interval, time_bucket
from gleanery.sources.scratch import materialize


def _with_slice_index(df: DataFrame, slice_no: Column) -> DataFrame:
    # Make the column non-nullable so Spark infers no IS NOT NULL join filter, which would prevent exchange reuse.
    return df.withColumn("slice_no", F.coalesce(slice_no, F.lit(0)))


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_no: Column,
    value_col: str,
) -> DataFrame:
    """Add ``previous`` and ``following``, the per-key lag and lead of ``value_col``, which must not be null."""
    df = _with_slice_index(df, slice_no)
    slice_window = Window.partitionBy(*keys, "slice_no").orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy("slice_no")
    endpoints = df.groupBy(*keys, "slice_no").agg(
        F.min_by(value_col, F.struct(*order_by)).alias("head"),
        F.max_by(value_col, F.struct(*order_by)).alias("tail"),
    )
    boundaries = endpoints.withColumns(
        {
            "before": F.lag("tail").over(key_window),
            "after": F.lead("head").over(key_window),
        }
    )
    lag_lead_cols = {
        "previous": F.coalesce(F.lag(value_col).over(slice_window), "before"),
        "following": F.coalesce(F.lead(value_col).over(slice_window), "after"),
    }
    joined = df.join(boundaries.drop("head", "tail"), [*keys, "slice_no"])
    return joined.withColumns(lag_lead_cols).drop("slice_no", "before", "after")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_no: Column,
    amount_col: str,
) -> DataFrame:
    """Add per-key sums of ``amount_col``: ``running_total`` through the current row, and the overall ``total``."""
    df = _with_slice_index(df, slice_no)
    running_window = (
        Window.partitionBy(*keys, "slice_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    key_window = Window.partitionBy(*keys).orderBy("slice_no")
    preceding_slices = key_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        df.groupBy(*keys, "slice_no")
        .agg(F.sum(amount_col).alias("subtotal"))
        .withColumns(
            {
                "carried": F.sum("subtotal").over(preceding_slices),
                "total": F.sum("subtotal").over(all_slices),
            }
        )
    )
    running_total = F.coalesce("carried", F.lit(0)) + F.sum(amount_col).over(
        running_window
    )
    joined = df.join(offsets, [*keys, "slice_no"])
    return joined.withColumn("running_total", running_total).drop(
        "slice_no", "subtotal", "carried"
    )


def collapse_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_no: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_cols`` into runs, using null-safe equality.

    Returns one row per run: the keys, a 1-based ``run_no``, the values, ``n_rows``, ``starts_at`` and
    ``next_starts_at``. The last two hold the first ``order_by`` column at the start of this run and the next.
    """
    partial_runs = materialize(
        _find_runs_within_slices(
            _with_slice_index(df, slice_no), keys, order_by, value_cols
        ),
        "runs",
    )
    is_boundary = F.expr("piece_no = 0 OR next_starts_at IS NULL")

    # Only the first and last run of a slice can cross a boundary. They also determine the run numbering.
    key_window = Window.partitionBy(*keys).orderBy("slice_no", "piece_no")
    is_new_run = ~F.col("value").eqNullSafe(F.lag("value").over(key_window))
    boundary_runs = partial_runs.filter(is_boundary).withColumns(
        {
            "runs_since_previous": F.when(
                F.col("piece_no") == 0, is_new_run.cast("int")
            ).otherwise(F.col("piece_no")),
            "next_starts_at": F.coalesce(
                "next_starts_at", F.lead("starts_at").over(key_window)
            ),
        }
    )
    boundary_runs = boundary_runs.withColumn(
        "run_no", F.sum("runs_since_previous").over(key_window)
    )
    merged_runs = boundary_runs.groupBy(*keys, "run_no", "value").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("min(starts_at) AS starts_at"),
        F.expr("max_by(next_starts_at, slice_no) AS next_starts_at"),
    )
    first_runs = boundary_runs.filter("piece_no = 0").select(
        *keys, "slice_no", "run_no"
    )
    interior_runs = partial_runs.filter(~is_boundary).join(
        first_runs, [*keys, "slice_no"]
    )
    runs = merged_runs.union(
        interior_runs.withColumn("run_no", F.expr("run_no + piece_no")).select(
            *merged_runs.columns
        )
    )
    return runs.select(
        *keys, "run_no", "value.*", "n_rows", "starts_at", "next_starts_at"
    )


def _find_runs_within_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the first row of each run within a slice, with a 0-based ``piece_no``. All windows share one sort."""
    slice_window = Window.partitionBy(*keys, "slice_no").orderBy(*order_by)
    numbered = df.select(
        *keys, "slice_no", *order_by, F.struct(*value_cols).alias("value")
    ).withColumns(
        {
            "position": F.row_number().over(slice_window),
            "slice_size": F.count("*").over(
                slice_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "previous": F.lag("value").over(slice_window),
        }
    )
    next_position = F.coalesce(
        F.lead("position").over(slice_window), F.col("slice_size") + 1
    )
    return numbered.filter("value IS DISTINCT FROM previous").select(
        *keys,
        "slice_no",
        "value",
        (F.row_number().over(slice_window) - 1).alias("piece_no"),
        (next_position - F.col("position")).alias("n_rows"),
        F.col(order_by[0]).alias("starts_at"),
        F.lead(order_by[0]).over(slice_window).alias("next_starts_at"),
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta, count_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's time spans (``first_at``, ``last_at``) that are at most ``max_gap`` apart, summing ``count_cols``.

    Spans that start in the same slice of width ``max_gap`` always merge, so they are pre-aggregated.
    The window then processes at most one row per key and slice.
    """
    aggregates = [
        F.expr("min(first_at) AS first_at"),
        F.expr("max(last_at) AS last_at"),
    ]
    aggregates += [F.expr(f"sum({name}) AS {name}") for name in count_cols]
    slices = spans.groupBy(
        *keys, time_bucket("first_at", max_gap).alias("slice_no")
    ).agg(*aggregates)
    key_window = Window.partitionBy(*keys).orderBy("slice_no")
    max_previous_end = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    slices = slices.withColumn(
        "after_gap", F.col("first_at") - max_previous_end > interval(max_gap)
    )
    numbered = slices.withColumn("span_no", F.count_if("after_gap").over(key_window))
    return numbered.groupBy(*keys, "span_no").agg(*aggregates).drop("span_no")


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, slice_no: Column
) -> DataFrame:
    """Return the exact ``median`` of ``value_col``, which must not be null, and the row count ``n_rows`` per key.

    Unlike Spark's built-in median, this does not buffer a key's values in memory. ``slice_no`` must depend
    only on ``value_col``.
    """
    counts = df.groupBy(*keys, value_col).agg(F.expr("count(*) AS n_equal"))
    ranked = with_running_total(counts, keys, [value_col], slice_no, "n_equal")
    middle_values = ranked.filter(
        "2 * running_total >= total AND 2 * (running_total - n_equal) <= total"
    )
    median = F.expr(f"min({value_col}) / 2 + max({value_col}) / 2 AS median")
    return middle_values.groupBy(*keys).agg(median, F.expr("max(total) AS n_rows"))
