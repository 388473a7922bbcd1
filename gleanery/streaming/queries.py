"""Queries that run each streaming job to completion over a data directory, writing to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.plans.quotes import DOCUMENT_FIELDS
from gleanery.plans.quotes.live_market import open_live_market
from gleanery.sources.scratch import new_scratch_path
from gleanery.sources.tables import LIVE_MARKET, MARKET_PAGES, QUOTE_TICKS, RUN_LOG
from gleanery.streaming import alerts, bars, market_hours, market_pages, sessions


def live_market_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current-quote collection after upserting all streamed market pages."""
    output_dir = new_scratch_path(spark, "live-market-stream")
    seed_path = LIVE_MARKET.path_in(data_dir)
    market_pages.poll_live_market(
        spark, MARKET_PAGES.path_in(data_dir), output_dir, seed_path, drain=True
    )
    return (
        open_live_market(spark, f"{output_dir}/collection", seed_path)
        .read()
        .select(*DOCUMENT_FIELDS, "quoted_at")
    )


def quote_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive of typed quotes parsed from the streamed market pages."""
    output_dir = new_scratch_path(spark, "quote-archive")
    market_pages.archive_quotes(
        spark, MARKET_PAGES.path_in(data_dir), output_dir, drain=True
    )
    return market_pages.open_quote_archive(spark, output_dir).read()


def market_hours_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed ticks captured during market hours."""
    output_dir = new_scratch_path(spark, "market-hours")
    market_hours.pass_market_hours(
        spark, QUOTE_TICKS.path_in(data_dir), output_dir, drain=True
    )
    return market_hours.read_filtered_ticks(spark, output_dir)


def quote_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly price bars aggregated from the streamed ticks."""
    output_dir = new_scratch_path(spark, "hourly-bars")
    bars.maintain_hourly_bars(
        spark, QUOTE_TICKS.path_in(data_dir), output_dir, drain=True
    )
    return bars.read_hourly_bars(spark, output_dir)


def price_move_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for price moves of five percent or more in the streamed ticks."""
    output_dir = new_scratch_path(spark, "price-alerts")
    alerts.raise_price_alerts(
        spark,
        QUOTE_TICKS.path_in(data_dir),
        LIVE_MARKET.path_in(data_dir),
        output_dir,
        drain=True,
    )
    return alerts.read_price_alerts(spark, output_dir)


def polling_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's continuous polling sessions from the streamed run log."""
    output_dir = new_scratch_path(spark, "polling-sessions")
    sessions.track_polling_sessions(
        spark, RUN_LOG.path_in(data_dir), output_dir, drain=True
    )
    return sessions.read_sessions(spark, output_dir)
