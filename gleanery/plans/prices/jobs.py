"""Jobs that collect, clean and merge price history."""

import logging
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.clock import parse_date
from gleanery.functions.numbers import plain_double
from gleanery.operators.columns import with_columns_no_pushdown
from gleanery.operators.keyed import get_latest_per_key, upsert_by_key
from gleanery.plans.prices import FEATURES, PRICE_CSV_HEADER, PRICE_FIELDS
from gleanery.plans.prices.cleaning import (
    get_clean_rows,
    validate_rows,
    get_rejected_rows,
)
from gleanery.plans.prices.pages import (
    FIRST_DATE,
    PAGE_LIMIT,
    ROW_POSITION,
    extract_raw_price_rows,
    parse_history_pages,
    get_short_rows,
    explode_table_rows,
)
from gleanery.plans.prices.series import build_daily_prices
from gleanery.sources.files import (
    read_csv,
    overwrite_csv,
    overwrite_parquet,
    require_disjoint_paths,
)
from gleanery.sources.scratch import cached, materialize
from gleanery.sources.snapshots import BucketedSnapshotTable
from gleanery.sources.tables import HISTORY_PAGES, PRICE_ROWS

_log = logging.getLogger(__name__)

_HEADER_BY_FIELD = {"symbol": "Symbol", **dict(zip(PRICE_FIELDS, PRICE_CSV_HEADER))}
_DAILY_PRICES_SCHEMA = f"symbol string, trade_date date, {', '.join(f'{n} double' for n in FEATURES)}, action string"


class CleaningReport(NamedTuple):
    """Row counts for a cleaning run. Incomplete rows are dropped and malformed rows are rejected."""

    n_rows: int
    n_kept: int
    n_dropped: int
    n_rejected: int
    has_missing_values: bool


def run_price_history_etl(
    spark: SparkSession,
    pages_path: str,
    staging_path: str,
    output_path: str,
    rejects_path: str,
    task: str = "both",
    page_limit: int = PAGE_LIMIT,
    first_date: date = FIRST_DATE,
    keep_date: bool = False,
    dedupe: bool = False,
) -> CleaningReport | None:
    """Stage daily rows from history pages as CSV, then clean them; ``task`` is collect, clean or both.

    The clean CSV contains the symbol and the five features. ``keep_date`` adds the date, and ``dedupe``
    removes duplicate rows caused by pagination lag.
    """
    if task not in ("collect", "clean", "both"):
        raise ValueError(f"task must be collect, clean or both, not {task!r}")
    require_disjoint_paths(spark, pages_path, staging_path, output_path, rejects_path)
    if task != "clean":
        pages_df = parse_history_pages(
            HISTORY_PAGES.read(spark, pages_path), page_limit
        )
        _collect_task(pages_df, staging_path, f"{rejects_path}/collect", first_date)
    if task == "collect":
        return None
    staged_df = _read_price_csv(
        spark, staging_path, dict.fromkeys(_HEADER_BY_FIELD, "string")
    )
    return _clean_task(
        staged_df.distinct() if dedupe else staged_df,
        output_path,
        f"{rejects_path}/clean",
        keep_date,
    )


def _collect_task(
    pages_df: DataFrame, staging_path: str, rejects_path: str, first_date: date
) -> None:
    with cached(explode_table_rows(pages_df)) as rows_df:
        n_short = overwrite_parquet(get_short_rows(rows_df), rejects_path)
        raw_df = extract_raw_price_rows(rows_df, first_date).select(*_HEADER_BY_FIELD)
        n_collected = overwrite_csv(
            raw_df.toDF(*_HEADER_BY_FIELD.values()), staging_path
        )
    _log.info("Collected %d rows; %d short ones were rejected", n_collected, n_short)


def _clean_task(
    staged_df: DataFrame, output_path: str, rejects_path: str, keep_date: bool
) -> CleaningReport:
    def write_clean(clean_df: DataFrame) -> int:
        clean_df = clean_df if keep_date else clean_df.drop("trade_date")
        return overwrite_csv(
            clean_df.toDF(*map(_HEADER_BY_FIELD.get, clean_df.columns)), output_path
        )

    return _write_clean_and_rejected(
        validate_rows(staged_df, date_first=True), write_clean, rejects_path
    )


def read_clean_features(
    spark: SparkSession, output_path: str, keep_date: bool = False
) -> DataFrame:
    """Read the clean CSV written by ``run_price_history_etl``."""
    key_types = (
        {"symbol": "string", "trade_date": "date"}
        if keep_date
        else {"symbol": "string"}
    )
    return _read_price_csv(
        spark, output_path, key_types | dict.fromkeys(FEATURES, "double")
    )


def _read_price_csv(
    spark: SparkSession, path: str, column_types: dict[str, str]
) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    return read_csv(
        spark, path, schema, [_HEADER_BY_FIELD[name] for name in column_types]
    ).fillna({"symbol": ""})


def collect_price_rows(
    spark: SparkSession,
    pages_path: str,
    output_path: str,
    rejects_path: str,
    page_limit: int = PAGE_LIMIT,
    first_date: date = FIRST_DATE,
) -> int:
    """Write the raw daily rows from history pages with their positions, and return the row count."""
    require_disjoint_paths(spark, pages_path, output_path, rejects_path)
    with cached(
        explode_table_rows(
            parse_history_pages(HISTORY_PAGES.read(spark, pages_path), page_limit)
        )
    ) as rows_df:
        overwrite_parquet(get_short_rows(rows_df), rejects_path)
        return overwrite_parquet(
            extract_raw_price_rows(rows_df, first_date), output_path
        )


def clean_price_rows(
    spark: SparkSession, rows_path: str, output_path: str, rejects_path: str
) -> CleaningReport:
    """Clean a table of staged price rows into typed features, preserving the date and ``row_id``."""
    require_disjoint_paths(spark, rows_path, output_path, rejects_path)
    validated_df = validate_rows(PRICE_ROWS.read(spark, rows_path))
    return _write_clean_and_rejected(
        validated_df, lambda df: overwrite_parquet(df, output_path), rejects_path
    )


def _write_clean_and_rejected(
    validated_df: DataFrame, write_clean: Callable[[DataFrame], int], rejects_path: str
) -> CleaningReport:
    """Write the rejected and clean rows. Validating twice is cheaper than caching all the raw strings."""
    n_rejected = overwrite_parquet(get_rejected_rows(validated_df), rejects_path)
    observation = Observation()
    counts = F.expr("count_if(reason = 'incomplete') AS n_dropped"), F.expr(
        "count_if(trade_date IS NULL) AS n_undated"
    )
    n_kept = write_clean(get_clean_rows(validated_df.observe(observation, *counts)))
    n_dropped = observation.get["n_dropped"]
    report = CleaningReport(
        n_kept + n_dropped + n_rejected,
        n_kept,
        n_dropped,
        n_rejected,
        any(observation.get.values()),
    )
    _log.info("%s", report)
    return report


def read_daily_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``merge_price_history`` table: one row per symbol and date, with the latest merge's ``action``."""
    prices_df = _open_daily_prices(spark, path).read()
    return prices_df.withColumn("action", F.expr("if(is_recent, action, 'kept')")).drop(
        "is_recent"
    )


def _open_daily_prices(spark: SparkSession, path: str) -> BucketedSnapshotTable:
    return BucketedSnapshotTable(
        spark, path, _DAILY_PRICES_SCHEMA, "symbol", n_buckets=64
    )


def merge_price_history(
    spark: SparkSession,
    pages_path: str,
    table_path: str,
    rejects_path: str,
    seed_path: str | None = None,
    page_limit: int = PAGE_LIMIT,
    first_date: date = FIRST_DATE,
) -> int:
    """Upsert crawled history pages into the daily prices table by symbol and date.

    A new table is seeded from the staged price rows at ``seed_path``. Only the crawled symbols are joined, and
    only their buckets are rewritten. Returns the number of rows written.
    """
    require_disjoint_paths(spark, pages_path, table_path, rejects_path, seed_path)
    table = _open_daily_prices(spark, table_path)
    with cached(
        explode_table_rows(
            parse_history_pages(HISTORY_PAGES.read(spark, pages_path), page_limit)
        )
    ) as rows_df:
        parsed_cols = {
            "trade_date": parse_date("trade_date"),
            **{name: plain_double(name) for name in FEATURES},
        }
        reason = """CASE WHEN trade_date IS NULL THEN 'bad_trade_date'
                         WHEN close_price IS NULL OR close_price <= 0 THEN 'bad_close_price' END"""
        crawled_df = with_columns_no_pushdown(
            extract_raw_price_rows(rows_df, first_date), parsed_cols
        ).withColumn("reason", F.expr(reason))
        invalid_df = crawled_df.filter("reason IS NOT NULL").select(
            *ROW_POSITION, "reason"
        )
        overwrite_parquet(
            invalid_df.union(get_short_rows(rows_df).drop("tokens")), rejects_path
        )

        valid_df = crawled_df.filter("reason IS NULL")
        if seed_path and not table.exists():
            merged_df = upsert_daily_prices(
                build_daily_prices(PRICE_ROWS.read(spark, seed_path), *FEATURES),
                valid_df,
            )
            return table.publish(merged_df, merged_df.limit(0))
        symbols_df = materialize(
            valid_df.select("symbol").distinct(), "crawled-symbols"
        )
        existing_df = (
            table.read(table.buckets_in(symbols_df))
            .withColumn("action", F.lit("kept"))
            .drop("is_recent")
        )
        merged_df = upsert_daily_prices(
            existing_df.join(symbols_df, "symbol", "left_semi"), valid_df
        )
        return table.publish(
            merged_df, existing_df.join(symbols_df, "symbol", "left_anti")
        )


def upsert_daily_prices(existing_df: DataFrame, crawled_df: DataFrame) -> DataFrame:
    """Upsert crawled rows by symbol and date, setting ``action`` to inserted, revised, unchanged or kept."""
    keys = ["symbol", "trade_date"]
    order_cols = ["page_no", "row_no"]
    incoming_df = get_latest_per_key(
        crawled_df.select(*keys, *order_cols, *FEATURES), keys, order_cols
    ).drop(*order_cols)
    merged_df = upsert_by_key(existing_df.select(*keys, *FEATURES), incoming_df, keys)
    action = "CASE WHEN action != 'updated' THEN action WHEN is_changed THEN 'revised' ELSE 'unchanged' END"
    return merged_df.withColumn("action", F.expr(action)).drop("is_changed")
