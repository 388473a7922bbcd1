"""Filters and transformations on the tick archive that are shared by several reports.

The archive may contain duplicate ticks. Reports pay the cost of deduplication only when duplicates affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions import clock
from gleanery.operators.keyed import get_first_per_key, get_latest_per_key
from gleanery.plans.quotes import QUOTE_PRICE_FIELDS, QUOTE_ORDER

TICK_KEY = ("capture_id", "row_no")

# The struct sorts by quote time, so min() returns a group's first price and max() its last.
TIMESTAMPED_PRICE = f"struct({', '.join(QUOTE_ORDER)}, ltp)"
TIMESTAMPED_PRICE_TYPE = (
    "struct<captured_at timestamp_ntz, capture_id bigint, row_no int, ltp double>"
)


def with_finite_prices(quotes: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    price_cols = (name for name in QUOTE_PRICE_FIELDS if name in quotes.columns)
    return quotes.withColumns(
        {
            name: F.expr(f"if(abs({name}) < double('inf'), {name}, NULL)")
            for name in price_cols
        }
    )


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null symbol and a finite, positive last traded price."""
    return ticks.filter("symbol IS NOT NULL AND ltp > 0 AND ltp < double('inf')")


def filter_trading_hours_ticks(ticks: DataFrame) -> DataFrame:
    """Keep priced ticks captured during trading hours and add a ``trade_date`` column."""
    trading_hours_ticks = filter_priced_ticks(ticks).filter(
        clock.is_market_open("captured_at")
    )
    return trading_hours_ticks.withColumn("trade_date", clock.local_date("captured_at"))


def get_closing_ticks(ticks: DataFrame, *value_cols: str) -> DataFrame:
    """Return ``value_cols`` from the last priced trading-hours tick per symbol and ``trade_date``."""
    projected_ticks = filter_trading_hours_ticks(ticks).select(
        "symbol", "trade_date", *QUOTE_ORDER, *value_cols
    )
    return with_finite_prices(
        get_latest_per_key(projected_ticks, ["symbol", "trade_date"], QUOTE_ORDER).drop(
            *QUOTE_ORDER
        )
    )


def get_symbol_sectors(documents: DataFrame) -> DataFrame:
    """Return each symbol's ``sector``, taken from its first document in the collection."""
    return get_first_per_key(
        documents.select("symbol", "doc_no", "sector"), ["symbol"], ["doc_no"]
    ).drop("doc_no")
