"""Load scraped quotes into the append-only history table, which has no primary key."""

import logging

from pyspark.sql import SparkSession

from gleanery.plans.quotes import QUOTE_CSV_HEADER, QUOTE_FIELDS, QUOTE_NUMERIC_FIELDS
from gleanery.plans.quotes.pages import (
    deduplicate_captures,
    parse_captures,
    quarantine_rejected_captures,
    get_valid_quotes,
)
from gleanery.sources.catalog import append_positional, create_table_if_absent
from gleanery.sources.files import read_csv, overwrite_csv, require_disjoint_paths
from gleanery.sources.scratch import cached
from gleanery.sources.tables import MARKET_PAGES

_log = logging.getLogger(__name__)

# The history table stores all numeric fields, including quantity, as 32-bit floats.
QUOTE_HISTORY_SCHEMA = "symbol string, " + ", ".join(
    f"{name} float" for name in QUOTE_NUMERIC_FIELDS
)


def load_quote_history(
    spark: SparkSession,
    pages_path: str,
    staging_path: str,
    table: str,
    rejects_path: str,
    location: str | None = None,
) -> int:
    """Scrape market pages into a staged CSV, create the history table if absent, and insert the quotes.

    Returns the number of rows inserted. Not idempotent: the table has no key, so reloading pages appends duplicates.
    """
    require_disjoint_paths(spark, pages_path, staging_path, rejects_path, location)
    with cached(
        deduplicate_captures(parse_captures(MARKET_PAGES.read(spark, pages_path)))
    ) as captures:
        n_rejected = quarantine_rejected_captures(captures, rejects_path)
        overwrite_csv(
            get_valid_quotes(captures).select(*QUOTE_FIELDS).toDF(*QUOTE_CSV_HEADER),
            staging_path,
        )
    _log.info("%d captures were rejected", n_rejected)
    create_table_if_absent(spark, table, QUOTE_HISTORY_SCHEMA, location)
    return insert_staged_quotes(spark, staging_path, table)


def insert_staged_quotes(spark: SparkSession, staging_path: str, table: str) -> int:
    """Insert the staged quotes by column position. This step can be retried on its own after a failure."""
    staged = read_csv(
        spark, staging_path, ", ".join(f"{name} string" for name in QUOTE_CSV_HEADER)
    )
    return append_positional(staged.fillna(""), table)
