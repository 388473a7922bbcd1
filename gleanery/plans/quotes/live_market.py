"""The current-quote collection, and the jobs that refresh it from market pages."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions import clock
from gleanery.operators.keyed import get_latest_per_key, upsert_by_key
from gleanery.plans.quotes import (
    QUOTE_CSV_HEADER,
    QUOTE_FIELDS,
    QUOTE_NUMERIC_FIELDS,
    QUOTE_ORDER,
)
from gleanery.plans.quotes.pages import (
    deduplicate_captures,
    parse_captures,
    quarantine_rejected_captures,
    get_valid_quotes,
)
from gleanery.plans.quotes.ticks import with_finite_prices
from gleanery.sources.files import read_csv, overwrite_csv, require_disjoint_paths
from gleanery.sources.job_log import log_run
from gleanery.sources.scratch import cached
from gleanery.sources.snapshots import SnapshotTable
from gleanery.sources.tables import (
    LIVE_MARKET,
    MARKET_PAGES,
    QUOTE_NUMERIC_FIELDS_SCHEMA,
)

_log = logging.getLogger(__name__)

# Each document stores its latest source capture and, because files may be partial updates, a timestamp per numeric
# field. This stops late-arriving data from overwriting newer values. ``action`` records the effect of the last load.
_QUOTE_LINEAGE_FIELDS = ("quoted_at", "capture_id", "row_no")
_UPDATE_STAMPS_SCHEMA = ", ".join(
    f"{name}: struct<at: timestamp_ntz, file_id: bigint>"
    for name in QUOTE_NUMERIC_FIELDS
)
_COLLECTION_SCHEMA = f"""
    {LIVE_MARKET.schema}, quoted_at timestamp_ntz, capture_id bigint, row_no int, set_at struct<{_UPDATE_STAMPS_SCHEMA}>,
    action string
"""
_STAGED_HEADER = (*QUOTE_CSV_HEADER, *QUOTE_ORDER)
_STAGED_SCHEMA = f"symbol string, {QUOTE_NUMERIC_FIELDS_SCHEMA}, captured_at string, capture_id bigint, row_no int"


def open_live_market(
    spark: SparkSession, path: str, seed_path: str | None = None
) -> SnapshotTable:
    """Open the collection at ``path``, optionally seeded from the document export at ``seed_path``."""
    return SnapshotTable(spark, path, _COLLECTION_SCHEMA, seed_path)


def upsert_quotes(documents: DataFrame, quotes: DataFrame) -> DataFrame:
    """Upsert each symbol's latest quote into its first document and return the updated collection.

    New symbols are inserted, and nothing is deleted. The upsert is idempotent and independent of the order
    in which quotes are applied.
    """
    latest = get_latest_per_key(quotes, ["symbol"], QUOTE_ORDER).withColumnRenamed(
        "captured_at", "quoted_at"
    )
    stamp_exprs = ", ".join(
        f"(quoted_at AS at, bigint(NULL) AS file_id) AS {name}"
        for name in QUOTE_NUMERIC_FIELDS
    )
    updates = latest.selectExpr("*", f"struct({stamp_exprs}) AS set_at")
    documents = with_finite_prices(documents.drop("action"))
    return upsert_by_key(
        documents,
        updates,
        ["symbol"],
        position="doc_no",
        recency=_QUOTE_LINEAGE_FIELDS,
        stamps="set_at",
    )


def refresh_live_market(
    spark: SparkSession,
    pages_path: str,
    collection_path: str,
    log_path: str,
    rejects_path: str,
    seed_path: str | None = None,
    received_from: date | None = None,
) -> int:
    """Scrape captured market pages and upsert their quotes by symbol.

    Returns the number of documents in the collection. The run is logged only after the write succeeds.
    If the directory retains old pages, set ``received_from`` to skip those received before that UTC date.
    """
    collection = open_live_market(spark, collection_path, seed_path)
    pages = MARKET_PAGES.read(spark, pages_path)
    if received_from:
        pages = pages.filter(pages.received_at >= received_from)
    with cached(parse_captures(pages)) as captures:
        _log.info(
            "%d captures were rejected",
            quarantine_rejected_captures(captures, rejects_path),
        )
        n_documents = collection.publish(
            upsert_quotes(collection.read(), get_valid_quotes(captures))
        )
    log_run(spark, log_path, "refresh_live_market", n_documents)
    return n_documents


def refresh_on_schedule(
    spark: SparkSession,
    pages_path: str,
    staging_path: str,
    collection_path: str,
    log_path: str,
    rejects_path: str,
    seed_path: str | None = None,
    task: str = "both",
) -> None:
    """Stage the hourly trading-day captures as CSV, then upsert them; ``task`` is scrape, load or both."""
    if task not in ("scrape", "load", "both"):
        raise ValueError(f"task must be scrape, load or both, not {task!r}")
    require_disjoint_paths(
        spark, pages_path, staging_path, collection_path, log_path, rejects_path
    )
    if task != "load":
        stage_scheduled_quotes(
            MARKET_PAGES.read(spark, pages_path), staging_path, rejects_path
        )
    if task != "scrape":
        collection = open_live_market(spark, collection_path, seed_path)
        n_documents = collection.publish(
            upsert_quotes(collection.read(), read_staged_quotes(spark, staging_path))
        )
        log_run(spark, log_path, "refresh_on_schedule", n_documents)


def stage_scheduled_quotes(
    pages: DataFrame, staging_path: str, rejects_path: str
) -> None:
    """Overwrite the staged CSV with quotes from scheduled captures; other pages are filtered out before parsing.

    The output files are unordered, so each row also includes the three ``QUOTE_ORDER`` sort columns.
    """
    scheduled = pages.filter(clock.is_scheduled_minute("captured_at"))
    with cached(deduplicate_captures(parse_captures(scheduled))) as captures:
        n_rejected = quarantine_rejected_captures(captures, rejects_path)
        quotes = get_valid_quotes(captures).selectExpr(
            *QUOTE_FIELDS, "string(captured_at)", "capture_id", "row_no"
        )
        n_quotes = overwrite_csv(quotes.toDF(*_STAGED_HEADER), staging_path)
    _log.info("Staged %d quotes; %d captures were rejected", n_quotes, n_rejected)


def read_staged_quotes(spark: SparkSession, staging_path: str) -> DataFrame:
    """Read the staged quotes. Scraped symbols are never null, so a blank symbol is restored to an empty string."""
    staged = read_csv(spark, staging_path, _STAGED_SCHEMA, _STAGED_HEADER).fillna(
        {"symbol": ""}
    )
    return staged.withColumn("captured_at", staged.captured_at.cast("timestamp_ntz"))
