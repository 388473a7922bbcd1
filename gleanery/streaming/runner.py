"""Helpers for starting streaming queries and deduplicating rows across micro-batches."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gleanery.functions import clock
from gleanery.sources.hourly import Hour, HourlyTable

POLL_SECONDS = 10


def run_stream(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    folder: str,
    drain: bool,
) -> StreamingQuery:
    """Call ``handle_batch`` on each micro-batch of ``stream_df``, resuming from the checkpoint in ``folder``.

    If ``drain`` is true, block until all available files are processed. Otherwise return the
    running query, which polls for new files every ``POLL_SECONDS``.
    """
    writer = stream_df.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    if not drain:
        return writer.trigger(processingTime=f"{POLL_SECONDS} seconds").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stream_id(batch_df: DataFrame) -> str:
    """Return the current streaming query ID. A new checkpoint gets a new ID and restarts batch IDs at 0."""
    return batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a unique key for the micro-batch that is stable across replays."""
    return f"{stream_id(batch_df)}/{batch_id}"


class BatchArrivals(NamedTuple):
    """The hourly partitions that a micro-batch covers, and its rows not seen in any earlier batch."""

    hours: list[Hour]
    new_rows: DataFrame


def record_arrivals(
    batch_df: DataFrame,
    batch_key: str,
    path: str,
    keys: Sequence[str],
    timestamp_col: str,
) -> BatchArrivals:
    """Store each row once, tagged with the first batch that contained it, so a replay returns the same new rows."""
    tagged_df = batch_df.withColumn("batch", F.lit(batch_key))
    state_table = HourlyTable(
        batch_df.sparkSession, path, tagged_df.schema, clock.local_time(timestamp_col)
    )
    scan_bounds = state_table.extent_of(tagged_df, keys[0])
    state_table.append_new(tagged_df, keys, scan_bounds)
    return BatchArrivals(
        scan_bounds.hours,
        state_table.read(scan_bounds.hours).filter(F.col("batch") == batch_key),
    )
