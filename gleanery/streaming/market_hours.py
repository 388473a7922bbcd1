"""Streaming filter that keeps only ticks captured during market hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gleanery.functions import clock
from gleanery.plans.quotes.ticks import TICK_KEY, with_finite_prices
from gleanery.sources.hourly import HourlyTable
from gleanery.sources.tables import QUOTE_TICKS
from gleanery.streaming.runner import run_stream

_FILTERED_TICKS_SCHEMA = """
    capture_id bigint, row_no int, local_time timestamp_ntz, on_schedule boolean, symbol string, ltp double,
    quantity bigint
"""


def filter_market_hours(ticks_df: DataFrame) -> DataFrame:
    """Filter ticks to market hours, adding their local time and a flag for those on the hourly schedule."""
    return with_finite_prices(
        ticks_df.filter(clock.is_market_open("captured_at"))
    ).select(
        *TICK_KEY,
        clock.local_time("captured_at").alias("local_time"),
        clock.is_scheduled_minute("captured_at").alias("on_schedule"),
        "symbol",
        "ltp",
        "quantity",
    )


def pass_market_hours(
    spark: SparkSession,
    ticks_path: str,
    folder: str,
    drain: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Deduplicate incoming ticks captured during market hours and append them to ``folder``/ticks."""
    filtered_df = filter_market_hours(
        QUOTE_TICKS.read_stream(spark, ticks_path, files_per_batch)
    )
    table = _open_filtered_ticks(spark, folder)
    return run_stream(
        filtered_df,
        lambda batch_df, _: table.append_new(batch_df, TICK_KEY),
        folder,
        drain,
    )


def read_filtered_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ticks written by ``pass_market_hours``."""
    return _open_filtered_ticks(spark, folder).read()


def _open_filtered_ticks(spark: SparkSession, folder: str) -> HourlyTable:
    return HourlyTable(
        spark, f"{folder}/ticks", _FILTERED_TICKS_SCHEMA, F.col("local_time")
    )
