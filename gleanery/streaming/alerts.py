"""Streaming alerts for large price moves in quote ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gleanery.operators.keyed import get_latest_per_key, align_by_key
from gleanery.plans.quotes.ticks import (
    TIMESTAMPED_PRICE,
    TIMESTAMPED_PRICE_TYPE,
    get_symbol_sectors,
    filter_trading_hours_ticks,
    with_finite_prices,
)
from gleanery.sources.daily import DailyTable
from gleanery.sources.scratch import cached
from gleanery.sources.tables import LIVE_MARKET, QUOTE_TICKS
from gleanery.streaming.runner import run_stream

_ALERT_KEY = ["symbol", "trade_date", "direction"]
_ALERT_SCHEMA = f"""
    symbol string, trade_date date, direction string, revision int, first_tick {TIMESTAMPED_PRICE_TYPE},
    peak_change double, sector string
"""


def detect_price_moves(ticks_df: DataFrame, threshold: float) -> DataFrame:
    """Return the first tick to move ``threshold`` percent and the peak change per symbol, trade date and direction."""
    breaches_df = with_finite_prices(filter_trading_hours_ticks(ticks_df)).filter(
        F.abs("percentage_change") >= threshold
    )
    return (
        breaches_df.withColumn(
            "direction", F.expr("if(percentage_change > 0, 'up', 'down')")
        )
        .groupBy(*_ALERT_KEY)
        .agg(
            F.expr(f"min({TIMESTAMPED_PRICE}) AS first_tick"),
            F.expr("max_by(percentage_change, abs(percentage_change)) AS peak_change"),
        )
    )


def compute_alert_revisions(published_df: DataFrame, moves_df: DataFrame) -> DataFrame:
    """Return new and revised alerts for ``moves_df``, skipping moves already covered by published alerts."""
    aligned_df = align_by_key(
        get_latest_per_key(published_df, _ALERT_KEY, ["revision"]), moves_df, _ALERT_KEY
    )
    merged_df = aligned_df.filter("incoming IS NOT NULL").selectExpr(
        "*",
        "coalesce(stored.revision + 1, 0) AS revision",
        "least(stored.first_tick, incoming.first_tick) AS first_tick",
        "sign(incoming.peak_change) * greatest(abs(stored.peak_change), abs(incoming.peak_change)) AS peak_change",
    )
    has_changed = (
        "NOT (first_tick <=> stored.first_tick AND peak_change <=> stored.peak_change)"
    )
    return merged_df.filter(has_changed).drop("stored", "incoming")


def raise_price_alerts(
    spark: SparkSession,
    ticks_path: str,
    documents_path: str,
    folder: str,
    threshold: float = 5.0,
    drain: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append a sector-enriched alert to ``folder``/alerts when a quote moves by at least ``threshold`` percent.

    Each alert is emitted once as revision 0. A late-arriving or larger move appends a correction as the next revision.
    """
    alerts_table = _open_alerts(spark, folder)

    def publish_alerts(ticks_df: DataFrame, _: int) -> None:
        with cached(detect_price_moves(ticks_df, threshold)) as moves_df:
            revisions_df = compute_alert_revisions(
                alerts_table.read(alerts_table.days_in(moves_df)), moves_df
            )
            alerts_table.append(
                revisions_df.join(
                    get_symbol_sectors(LIVE_MARKET.read(spark, documents_path)),
                    "symbol",
                    "left",
                )
            )

    return run_stream(
        QUOTE_TICKS.read_stream(spark, ticks_path, files_per_batch),
        publish_alerts,
        folder,
        drain,
    )


def read_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest revision of each alert written by ``raise_price_alerts``."""
    return get_latest_per_key(
        _open_alerts(spark, folder).read(), _ALERT_KEY, ["revision"]
    ).selectExpr(
        *_ALERT_KEY,
        "first_tick.captured_at AS first_at",
        "first_tick.ltp AS first_ltp",
        "peak_change",
        "sector",
    )


def _open_alerts(spark: SparkSession, folder: str) -> DailyTable:
    return DailyTable(spark, f"{folder}/alerts", _ALERT_SCHEMA, "trade_date")
