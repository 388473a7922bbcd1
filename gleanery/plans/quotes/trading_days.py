"""Daily aggregations of the tick archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.ranking import top_per_group
from gleanery.plans.quotes import QUOTE_ORDER
from gleanery.plans.quotes.ticks import (
    TIMESTAMPED_PRICE,
    get_closing_ticks,
    get_symbol_sectors,
    filter_trading_hours_ticks,
)
from gleanery.sources.daily import DailyTable
from gleanery.sources.tables import QUOTE_TICKS

_DAILY_BAR_SCHEMA = (
    "symbol string, trade_date date, first_ltp double, max_ltp double, min_ltp double, last_ltp double, "
    "quantity bigint, n_ticks bigint"
)


def build_daily_bars(ticks: DataFrame) -> DataFrame:
    """Build one OHLCV bar per symbol and trading day. Quantity is cumulative, so it comes from the last tick."""
    distinct_ticks = (
        filter_trading_hours_ticks(ticks)
        .select("symbol", "trade_date", *QUOTE_ORDER, "ltp", "quantity")
        .distinct()
    )
    return distinct_ticks.groupBy("symbol", "trade_date").agg(
        F.expr(f"min({TIMESTAMPED_PRICE}).ltp AS first_ltp"),
        F.expr("max(ltp) AS max_ltp"),
        F.expr("min(ltp) AS min_ltp"),
        F.expr(f"max({TIMESTAMPED_PRICE}).ltp AS last_ltp"),
        F.max_by("quantity", F.struct(*QUOTE_ORDER)).alias("quantity"),
        F.expr("count(*) AS n_ticks"),
    )


def open_daily_bars(spark: SparkSession, path: str) -> DailyTable:
    """Open the daily bars table written by ``store_daily_bars``."""
    return DailyTable(spark, path, _DAILY_BAR_SCHEMA, "trade_date")


def store_daily_bars(spark: SparkSession, ticks_path: str, bars_path: str) -> int:
    """Overwrite only the daily partitions covered by the ticks and return the number of bars."""
    return open_daily_bars(spark, bars_path).replace_days(
        build_daily_bars(QUOTE_TICKS.read(spark, ticks_path))
    )


def compute_sector_breadth(ticks: DataFrame, documents: DataFrame) -> DataFrame:
    """Count advancing, declining and unchanged symbols and sum the traded value per trading day and sector."""
    closes = get_closing_ticks(ticks, "ltp", "percentage_change", "quantity").join(
        get_symbol_sectors(documents), "symbol", "left"
    )
    return closes.groupBy(
        "trade_date", F.expr("coalesce(sector, 'unknown') AS sector")
    ).agg(
        F.expr("count(*) AS n_symbols"),
        F.expr("count_if(percentage_change > 0) AS n_up"),
        F.expr("count_if(percentage_change < 0) AS n_down"),
        F.expr("count_if(percentage_change = 0) AS n_flat"),
        F.expr("sum(if(quantity > 0, ltp * quantity, 0)) AS traded_value"),
    )


def get_top_movers(ticks: DataFrame, limit: int = 10) -> DataFrame:
    """Return each trading day's top gainers and losers, ranked by percentage change at the close."""
    movers = get_closing_ticks(ticks, "ltp", "percentage_change").filter(
        "percentage_change != 0"
    )
    movers = movers.withColumn(
        "side", F.expr("if(percentage_change > 0, 'gainer', 'loser')")
    )
    order_by = [F.abs("percentage_change").desc(), "symbol"]
    top_movers = top_per_group(movers, ["trade_date", "side"], order_by, limit)
    return top_movers.select(
        "trade_date", "side", "place", "symbol", "ltp", "percentage_change"
    )


def reconcile_closes(
    ticks: DataFrame, daily_prices: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Compare each day's last polled price with the published close, for days with at least one polled price."""
    polled_closes = get_closing_ticks(ticks, "ltp").withColumnRenamed(
        "ltp", "polled_close"
    )
    # Safe to broadcast: at most one row per calendar day, regardless of archive size.
    polled_days = F.broadcast(
        filter_trading_hours_ticks(ticks).select("trade_date").distinct()
    )
    published_closes = daily_prices.join(
        polled_days, "trade_date", "left_semi"
    ).selectExpr("symbol", "trade_date", "close_price AS published_close")
    verdict_expr = f"""
        CASE WHEN published_close IS NULL THEN 'not_published'
             WHEN polled_close IS NULL THEN 'not_polled'
             WHEN abs(polled_close - published_close) <= {float(tolerance)} THEN 'match'
             ELSE 'mismatch' END
    """
    return polled_closes.join(
        published_closes, ["symbol", "trade_date"], "full"
    ).withColumn("verdict", F.expr(verdict_expr))
