"""Daily price series per symbol and the metrics derived from them.

``build_daily_prices`` deduplicates to one row per symbol and date. Each symbol's row count is then bounded by
the number of calendar days, regardless of input size, so downstream windows can safely partition by symbol.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.functions.clock import parse_date
from gleanery.functions.numbers import plain_double
from gleanery.operators.columns import with_columns_no_pushdown
from gleanery.operators.joins import forward_fill

SYMBOL_DATE_WINDOW = "PARTITION BY symbol ORDER BY trade_date"

# Published prices and percent changes are rounded to two decimal places.
_PRICE_TOLERANCE = 0.005
_PERCENT_TOLERANCE = 0.0125

# Small enough that the EMA weights within a block stay well inside the range of a double.
_STEPS_PER_BLOCK = 256


def build_daily_prices(price_rows: DataFrame, *numeric_cols: str) -> DataFrame:
    """Return one row per symbol and ``trade_date``, with ``close_price`` and ``numeric_cols`` parsed as doubles.

    Rows without a valid date and a positive close are dropped first; of the rest, the highest ``row_id`` is kept.
    """
    numeric_cols = tuple(dict.fromkeys(("close_price", *numeric_cols)))
    parsed_cols = {
        "trade_date": parse_date("trade_date"),
        **{name: plain_double(name) for name in numeric_cols},
    }
    valid = with_columns_no_pushdown(price_rows, parsed_cols).filter(
        "trade_date IS NOT NULL AND close_price > 0"
    )
    return valid.groupBy("symbol", "trade_date").agg(
        *(F.expr(f"max_by({c}, row_id) AS {c}") for c in numeric_cols)
    )


def compute_window_fields(daily_prices: DataFrame) -> DataFrame:
    """Compute the prior close, close rank, running volume and moving aggregates. Requires a ``volume`` column."""
    return daily_prices.selectExpr(
        "symbol",
        "trade_date",
        "close_price",
        f"lag(close_price) OVER ({SYMBOL_DATE_WINDOW}) AS prior_close",
        "rank() OVER (PARTITION BY symbol ORDER BY close_price DESC) AS close_rank",
        f"sum(coalesce(volume, 0)) OVER ({SYMBOL_DATE_WINDOW} ROWS UNBOUNDED PRECEDING) AS running_volume",
        f"avg(close_price) OVER ({SYMBOL_DATE_WINDOW} ROWS 4 PRECEDING) AS mean_close_5",
        f"max(close_price) OVER ({SYMBOL_DATE_WINDOW} RANGE 29 PRECEDING) AS max_close_30d",
    )


def find_continuity_breaks(daily_prices: DataFrame) -> DataFrame:
    """Return the published previous closes and price changes that are inconsistent with the series.

    ``daily_prices`` must include ``previous_close``, ``price_change`` and ``percent_change``.
    """
    checks = f"""stack(3,
        'previous_close', previous_close, prior_close, {_PRICE_TOLERANCE}D,
        'price_change', price_change, close_price - previous_close, {_PRICE_TOLERANCE}D,
        'percent_change', percent_change, try_divide(100 * (close_price - previous_close), previous_close),
            {_PERCENT_TOLERANCE}D
    ) AS (check_name, stated, expected, tolerance)"""
    return (
        daily_prices.withColumn(
            "prior_close", F.expr(f"lag(close_price) OVER ({SYMBOL_DATE_WINDOW})")
        )
        .selectExpr("symbol", "trade_date", checks)
        .filter("abs(stated - expected) > tolerance")
        .drop("tolerance")
    )


def compute_adjusted_closes(price_rows: DataFrame, min_drop: float = 0.04) -> DataFrame:
    """Back-adjust the closes in the staged ``price_rows`` for splits and bonus issues.

    After such an event the exchange lowers the previous close. Scaling all earlier closes by the same factor
    stops a model from treating it as a crash. Continuity breaks have other causes too, so adjust only if:

    - the previous close is at least ``min_drop`` below the last close (a 1-for-20 bonus issue gives 4.8%);
    - the symbol has a price on the market's preceding trading day, which rules out missing data; and
    - no staged row for that day has a close equal to the previous close, which rules out a later correction.
    """
    daily = build_daily_prices(price_rows, "previous_close")
    # At most one row per calendar day regardless of symbol count, so it is safe to broadcast.
    calendar = (
        daily.select("trade_date")
        .distinct()
        .selectExpr("*", "lag(trade_date) OVER (ORDER BY trade_date) AS eve")
    )
    staged_closes = price_rows.select(
        "symbol",
        parse_date("trade_date").alias("eve"),
        plain_double("close_price").alias("previous_close"),
    )
    ratio = f"previous_close / lag(close_price) OVER ({SYMBOL_DATE_WINDOW})"
    adjustment_expr = f"""if(lag(trade_date) OVER ({SYMBOL_DATE_WINDOW}) = eve AND was_stated IS NULL
                      AND previous_close > 0 AND {ratio} <= {1 - min_drop}D, {ratio}, 1)"""
    later_days = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily.join(F.broadcast(calendar), "trade_date")
        .join(
            staged_closes.distinct().withColumn("was_stated", F.lit(True)),
            staged_closes.columns,
            "left",
        )
        .withColumn("step", F.expr(adjustment_expr))
        .withColumn(
            "factor", F.coalesce(F.product("step").over(later_days), F.lit(1.0))
        )
        .selectExpr(
            "symbol",
            "trade_date",
            "close_price",
            "factor",
            "close_price * factor AS adjusted_close",
        )
    )


def fill_gaps(daily_prices: DataFrame) -> DataFrame:
    """Forward-fill each symbol's close over all market trading days between its first and last date."""
    # At most one row per calendar day regardless of symbol count, so it is safe to broadcast.
    calendar = F.broadcast(daily_prices.select("trade_date").distinct())
    observed = daily_prices.withColumnRenamed("trade_date", "source_date")
    filled = forward_fill(
        observed, ["symbol"], "source_date", F.col("source_date"), "trade_date"
    )
    return filled.join(calendar, "trade_date", "left_semi").selectExpr(
        "symbol",
        "trade_date",
        "close_price",
        "source_date",
        "source_date < trade_date AS is_filled",
    )


def build_monthly_bars(daily_prices: DataFrame) -> DataFrame:
    """Aggregate to monthly bars with returns. Requires ``high_price``, ``low_price``, ``volume`` and ``turnover``."""
    bars = daily_prices.groupBy(
        "symbol", F.expr("trunc(trade_date, 'month') AS month_start")
    ).agg(
        F.expr("count(*) AS n_days"),
        F.expr("max(high_price) AS high_price"),
        F.expr("min(low_price) AS low_price"),
        F.expr("max_by(close_price, trade_date) AS close_price"),
        F.expr("sum(volume) AS volume"),
        F.expr("sum(turnover) AS turnover"),
    )
    month_window = Window.partitionBy("symbol").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    monthly_return = F.col("close_price") / F.lag("close_price").over(month_window) - 1
    return bars.withColumn("monthly_return", F.when(is_consecutive, monthly_return))


def compute_exponential_averages(
    daily_prices: DataFrame, periods: Sequence[int] = (12, 26)
) -> DataFrame:
    """Compute the exponential moving average (EMA) for each period N as ``ema_N``, seeded with the first close.

    The recurrence unrolls to a running sum of closes with geometrically decaying weights. The weights would
    underflow over a full history, so the sum restarts in each block, weighted relative to the block's last
    step, and is then combined with the decayed totals of earlier blocks. No terms are truncated.
    """
    if min(periods) < 2:
        raise ValueError(f"a period has at least two steps: {periods}")
    block_size = _STEPS_PER_BLOCK
    indexed = daily_prices.selectExpr(
        "*", f"row_number() OVER ({SYMBOL_DATE_WINDOW}) - 1 AS step"
    ).selectExpr(
        "*",
        f"step DIV {block_size} AS block",
        f"{block_size - 1} - step % {block_size} AS steps_left",
    )
    running_sum_exprs = []
    prior_total_exprs = []
    ema_exprs = []
    for period in periods:
        alpha = f"{2 / (period + 1)!r}D"
        decay = f"{1 - 2 / (period + 1)!r}D"
        running_sum_exprs.append(
            f"""sum(close_price * if(step = 0, 1, {alpha}) * pow({decay}, steps_left))
                OVER (PARTITION BY symbol, block ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS sum_{period}"""
        )
        prior_total_exprs.append(
            f"""collect_list(if(steps_left = 0, sum_{period}, NULL))
                OVER ({SYMBOL_DATE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_{period}"""
        )
        ema_exprs.append(f"""aggregate(array_append(earlier_{period}, sum_{period}), 0D,
                          (carried, total) -> carried * pow({decay}, {block_size}) + total)
                / pow({decay}, steps_left) AS ema_{period}""")
    block_sums = indexed.selectExpr("*", *running_sum_exprs).selectExpr(
        "*", *prior_total_exprs
    )
    return block_sums.selectExpr("symbol", "trade_date", "close_price", *ema_exprs)


def compute_risk_profile(
    daily_prices: DataFrame, min_returns_for_beta: int = 10
) -> DataFrame:
    """Compute each symbol's volatility, beta against the equal-weighted market return, and maximum drawdown."""
    returns = daily_prices.selectExpr(
        "symbol",
        "trade_date",
        f"close_price / lag(close_price) OVER ({SYMBOL_DATE_WINDOW}) - 1 AS own_return",
        f"1 - close_price / max(close_price) OVER ({SYMBOL_DATE_WINDOW} ROWS UNBOUNDED PRECEDING) AS drawdown",
    )
    # At most one row per calendar day regardless of symbol count, so it is safe to broadcast.
    market = F.broadcast(
        returns.groupBy("trade_date").agg(F.expr("avg(own_return) AS mean_return"))
    )
    joined = returns.join(market, "trade_date").selectExpr(
        "*", "nvl2(own_return, mean_return, NULL) AS market_return"
    )
    beta = f"""CASE WHEN count(own_return) >= {int(min_returns_for_beta)} AND min(market_return) < max(market_return)
                    THEN try_divide(covar_samp(own_return, market_return), var_samp(market_return)) END AS beta"""
    return joined.groupBy("symbol").agg(
        F.expr("count(own_return) AS n_returns"),
        F.expr("stddev_samp(own_return) AS volatility"),
        F.expr(beta),
        F.expr("max(drawdown) AS max_drawdown"),
    )


def fit_growth_trends(daily_prices: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit a least-squares line to each symbol's log closes, using a single aggregation for all symbols."""
    points = daily_prices.selectExpr(
        "*", "double(unix_date(trade_date)) AS x", "ln(close_price) AS y"
    )
    regression_stats = points.groupBy("symbol").agg(
        F.expr("count(*) AS n_days"),
        F.expr("max(trade_date) AS last_date"),
        F.expr("min(close_price) < max(close_price) AS has_moved"),
        F.expr("regr_slope(y, x) AS slope"),
        F.expr("avg(y) + regr_slope(y, x) * (max(x) - avg(x)) AS last_fitted"),
        F.expr("regr_r2(y, x) AS explained"),
    )
    return regression_stats.filter(
        f"has_moved AND n_days >= {int(min_days)}"
    ).selectExpr(
        "symbol",
        "n_days",
        "last_date",
        "exp(slope) AS daily_factor",
        "exp(last_fitted) AS fitted_close",
        "greatest(1 - explained, 0) AS unexplained",
    )
