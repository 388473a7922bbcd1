"""Profile the cardinality and distribution of the quote archive using bounded-memory aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions import clock
from gleanery.plans.quotes.ticks import TICK_KEY, filter_priced_ticks

# 2^14 HyperLogLog (HLL) registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def estimate_distinct_counts_per_period(ticks: DataFrame) -> DataFrame:
    """Estimate distinct symbols and captures per local day, per week (starting Sunday), and overall.

    The archive is scanned once to build daily HLL sketches, which are merged for the longer periods.
    """
    daily_sketches = ticks.groupBy(clock.local_date("captured_at").alias("day")).agg(
        F.expr("count(*) AS n_rows"),
        # HLL sketches ignore empty strings, so add a suffix to count the empty symbol too.
        F.expr(f"hll_sketch_agg(concat(symbol, '.'), {_SKETCH_BITS}) AS symbols"),
        F.expr(f"hll_sketch_agg(capture_id, {_SKETCH_BITS}) AS captures"),
    )
    periods = "stack(3, 'day', day, 'week', day - (dayofweek(day) - 1), 'all', NULL) AS (grain, period_start)"
    return (
        daily_sketches.selectExpr("*", periods)
        .groupBy("grain", "period_start")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(symbols)) AS n_symbols"),
            F.expr("hll_sketch_estimate(hll_union_agg(captures)) AS n_captures"),
        )
    )


def estimate_price_quantiles(ticks: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each symbol's 5th, 50th and 95th price percentiles, with a rank error of about 1 / ``accuracy``."""
    prices = filter_priced_ticks(ticks).select("symbol", *TICK_KEY, "ltp").distinct()
    quantiles = F.percentile_approx("ltp", [0.05, 0.5, 0.95], accuracy)
    summary = prices.groupBy("symbol").agg(
        F.expr("count(*) AS n_ticks"), quantiles.alias("quantiles")
    )
    return summary.selectExpr(
        "symbol",
        "n_ticks",
        "quantiles[0] AS p05",
        "quantiles[1] AS p50",
        "quantiles[2] AS p95",
    )


def find_heavy_hitter_symbols(ticks: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the symbols that account for at least ``min_share`` of the rows, including duplicates.

    Counts are exact, since map-side partial aggregation makes a count per symbol as cheap as a sketch.
    """
    n_total = ticks.agg(F.count("symbol")).scalar()
    counts = (
        ticks.filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(F.expr("count(*) AS n_estimate"))
    )
    return counts.withColumn("n_total", n_total).filter(
        f"n_estimate >= n_total * {float(min_share)}"
    )
