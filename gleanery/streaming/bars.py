"""Streaming aggregation of hourly price bars that handles late and duplicate ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gleanery.functions import clock
from gleanery.operators.keyed import get_latest_per_key
from gleanery.plans.quotes import QUOTE_ORDER
from gleanery.plans.quotes.ticks import (
    TICK_KEY,
    TIMESTAMPED_PRICE,
    TIMESTAMPED_PRICE_TYPE,
    filter_priced_ticks,
)
from gleanery.sources.hourly import ScanBounds, HourlyTable
from gleanery.sources.tables import QUOTE_TICKS
from gleanery.streaming.runner import batch_name, record_arrivals, run_stream

_BAR_KEY = ["symbol", "bar_start"]
_BAR_SCHEMA = f"""
    symbol string, bar_start timestamp_ntz, first_tick {TIMESTAMPED_PRICE_TYPE}, last_tick {TIMESTAMPED_PRICE_TYPE},
    max_ltp double, min_ltp double, n_ticks bigint, batch string
"""


def extend_bars(published_df: DataFrame, new_ticks_df: DataFrame) -> DataFrame:
    """Merge ticks not yet counted in ``published_df`` into their bars and return the new and updated bars."""
    single_tick_bars_df = new_ticks_df.withColumn(
        "bar_start", clock.truncate_to_local_hour("captured_at")
    ).selectExpr(
        *_BAR_KEY,
        f"{TIMESTAMPED_PRICE} AS first_tick",
        f"{TIMESTAMPED_PRICE} AS last_tick",
        "ltp AS max_ltp",
        "ltp AS min_ltp",
        "1L AS n_ticks",
    )
    affected_bars_df = published_df.join(
        single_tick_bars_df.select(*_BAR_KEY).distinct(), _BAR_KEY, "left_semi"
    )
    current_bars_df = get_latest_per_key(
        affected_bars_df, _BAR_KEY, ["n_ticks"]
    ).select(*single_tick_bars_df.columns)
    return (
        single_tick_bars_df.union(current_bars_df)
        .groupBy(*_BAR_KEY)
        .agg(
            F.expr("min(first_tick) AS first_tick"),
            F.expr("max(last_tick) AS last_tick"),
            F.expr("max(max_ltp) AS max_ltp"),
            F.expr("min(min_ltp) AS min_ltp"),
            F.expr("sum(n_ticks) AS n_ticks"),
        )
    )


def maintain_hourly_bars(
    spark: SparkSession,
    ticks_path: str,
    folder: str,
    drain: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Incrementally maintain one price bar per symbol and local hour in ``folder``/bars.

    A new version of a bar is appended whenever it gains ticks, so the row with the highest tick count is current.
    """
    bars_table = _open_bars(spark, folder)
    ticks_df = filter_priced_ticks(
        QUOTE_TICKS.read_stream(spark, ticks_path, files_per_batch)
    ).select("symbol", *QUOTE_ORDER, "ltp")

    def update_bars(batch_df: DataFrame, batch_id: int) -> None:
        batch_key = batch_name(batch_df, batch_id)
        hours, new_ticks_df = record_arrivals(
            batch_df, batch_key, f"{folder}/ticks", TICK_KEY, "captured_at"
        )
        updated_bars_df = extend_bars(
            bars_table.read(hours).filter(F.col("batch") != batch_key), new_ticks_df
        )
        bars_table.append_new(
            updated_bars_df.withColumn("batch", F.lit(batch_key)),
            _BAR_KEY,
            ScanBounds(hours, F.col("batch") == batch_key),
        )

    return run_stream(ticks_df, update_bars, folder, drain)


def read_hourly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version of each bar written by ``maintain_hourly_bars``."""
    published_df = _open_bars(spark, folder).read()
    prices_df = published_df.selectExpr(
        *_BAR_KEY,
        "first_tick.ltp AS first_ltp",
        "max_ltp",
        "min_ltp",
        "last_tick.ltp AS last_ltp",
        "n_ticks",
    )
    return get_latest_per_key(prices_df, _BAR_KEY, ["n_ticks"])


def _open_bars(spark: SparkSession, folder: str) -> HourlyTable:
    return HourlyTable(
        spark, f"{folder}/bars", _BAR_SCHEMA, clock.local_time("bar_start")
    )
