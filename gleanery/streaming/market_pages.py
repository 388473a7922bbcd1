"""Streaming jobs that ingest captured market pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gleanery.functions import clock
from gleanery.plans.quotes.live_market import upsert_quotes, open_live_market
from gleanery.plans.quotes.pages import (
    deduplicate_captures,
    parse_captures,
    get_rejected_captures,
    get_valid_quotes,
)
from gleanery.plans.quotes.ticks import TICK_KEY
from gleanery.sources.hourly import HourlyTable
from gleanery.sources.job_log import log_run, read_job_log
from gleanery.sources.scratch import cached
from gleanery.sources.tables import MARKET_PAGES, QUOTE_NUMERIC_FIELDS_SCHEMA
from gleanery.streaming.runner import run_stream, stream_id

_ARCHIVE_SCHEMA = f"capture_id bigint, row_no int, captured_at timestamp_ntz, local_date date, symbol string, {QUOTE_NUMERIC_FIELDS_SCHEMA}"


def poll_live_market(
    spark: SparkSession,
    pages_path: str,
    folder: str,
    seed_path: str | None = None,
    drain: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Upsert quotes from incoming market pages into the current-quote collection in ``folder``/collection.

    The collection is the only state. It tracks the source of each quote, so late pages, duplicates and replayed
    batches cannot overwrite newer data. A replayed batch is upserted again but is not logged twice.
    """
    collection = open_live_market(spark, f"{folder}/collection", seed_path)
    last_logged_batch_ids = dict(
        read_job_log(spark, f"{folder}/log")
        .groupBy("stream_id")
        .max("batch_id")
        .dropna()
        .collect()
    )

    def upsert_batch(pages_df: DataFrame, batch_id: int) -> None:
        with cached(parse_captures(pages_df)) as captures_df:
            _quarantine_rejected_captures(captures_df, folder)
            n_documents = collection.publish(
                upsert_quotes(collection.read(), get_valid_quotes(captures_df))
            )
        if batch_id > last_logged_batch_ids.get(stream_id(pages_df), -1):
            log_run(
                spark,
                f"{folder}/log",
                "poll_live_market",
                n_documents,
                stream_id(pages_df),
                batch_id,
            )

    return run_stream(
        MARKET_PAGES.read_stream(spark, pages_path, files_per_batch),
        upsert_batch,
        folder,
        drain,
    )


def archive_quotes(
    spark: SparkSession,
    pages_path: str,
    folder: str,
    drain: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append deduplicated quotes from valid market pages to ``folder``/quotes, partitioned by local date and hour."""
    archive_table = open_quote_archive(spark, folder)

    def archive_batch(pages_df: DataFrame, _: int) -> None:
        with cached(deduplicate_captures(parse_captures(pages_df))) as captures_df:
            _quarantine_rejected_captures(captures_df, folder)
            # Skip fully archived captures before exploding them. Compare counts, as an interrupted write may be partial.
            archived_counts_df = (
                archive_table.known(captures_df, ["capture_id"])
                .groupBy("capture_id")
                .count()
            )
            pending_df = captures_df.join(
                archived_counts_df, "capture_id", "left"
            ).filter("NOT count <=> size(quotes)")
            archive_table.append_new(get_valid_quotes(pending_df), TICK_KEY)

    return run_stream(
        MARKET_PAGES.read_stream(spark, pages_path, files_per_batch),
        archive_batch,
        folder,
        drain,
    )


def open_quote_archive(spark: SparkSession, folder: str) -> HourlyTable:
    """Return the output table of ``archive_quotes``."""
    return HourlyTable(
        spark, f"{folder}/quotes", _ARCHIVE_SCHEMA, clock.local_time("captured_at")
    )


def _quarantine_rejected_captures(captures_df: DataFrame, folder: str) -> None:
    rejected_df = get_rejected_captures(captures_df)
    # Rejected captures are rare, so they all go into the first hourly partition of their day.
    day_start = clock.local_date("captured_at").cast("timestamp_ntz")
    table = HourlyTable(
        captures_df.sparkSession, f"{folder}/rejected", rejected_df.schema, day_start
    )
    table.append_new(rejected_df, ["capture_id"])
