"""Entry points for the quote jobs and reports, run against the tables in a data directory.

Jobs write to a new scratch directory and return the data they wrote.
"""

from pyspark.sql import DataFrame, SparkSession

from gleanery.plans.prices.series import build_daily_prices
from gleanery.plans.quotes import (
    DOCUMENT_FIELDS,
    history,
    live_market,
    monitoring,
    pages,
    profile,
    quality,
    staged_files,
    timeline,
    trading_days,
)
from gleanery.sources.catalog import temporary_table_name
from gleanery.sources.files import read_parquet
from gleanery.sources.scratch import new_scratch_path
from gleanery.sources.tables import (
    LIVE_MARKET,
    MARKET_PAGES,
    PRICE_ROWS,
    QUOTE_FILES,
    QUOTE_TICKS,
)


def live_market_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the quotes from all valid market pages and return the live market collection."""
    output_dir = new_scratch_path(spark, "live-market")
    live_market.refresh_live_market(
        spark,
        pages_path=MARKET_PAGES.path_in(data_dir),
        collection_path=f"{output_dir}/collection",
        log_path=f"{output_dir}/log",
        rejects_path=f"{output_dir}/rejected",
        seed_path=LIVE_MARKET.path_in(data_dir),
    )
    documents = live_market.open_live_market(spark, f"{output_dir}/collection").read()
    return documents.select(*DOCUMENT_FIELDS, "action", "quoted_at")


def scheduled_market_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the hourly trading-day captures as CSV, upsert them and return the collection."""
    output_dir = new_scratch_path(spark, "scheduled-market")
    live_market.refresh_on_schedule(
        spark,
        pages_path=MARKET_PAGES.path_in(data_dir),
        staging_path=f"{output_dir}/staged",
        collection_path=f"{output_dir}/collection",
        log_path=f"{output_dir}/log",
        rejects_path=f"{output_dir}/rejected",
        seed_path=LIVE_MARKET.path_in(data_dir),
    )
    documents = live_market.open_live_market(spark, f"{output_dir}/collection").read()
    return documents.select(*DOCUMENT_FIELDS, "action", "quoted_at")


def staged_quotes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the numeric fields present in the staged CSV files and return the collection."""
    output_dir = new_scratch_path(spark, "staged-upsert")
    staged_files.upsert_staged_files(
        spark,
        files_path=QUOTE_FILES.path_in(data_dir),
        collection_path=f"{output_dir}/collection",
        log_path=f"{output_dir}/log",
        rejects_path=f"{output_dir}/rejected",
        seed_path=LIVE_MARKET.path_in(data_dir),
    )
    return (
        live_market.open_live_market(spark, f"{output_dir}/collection")
        .read()
        .select(*DOCUMENT_FIELDS, "action")
    )


def quote_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid market pages into a new history table and return its rows."""
    output_dir = new_scratch_path(spark, "quote-history")
    with temporary_table_name(spark, "quote_history") as table:
        pages_path = MARKET_PAGES.path_in(data_dir)
        history.load_quote_history(
            spark,
            pages_path,
            f"{output_dir}/staged",
            table,
            f"{output_dir}/rejected",
            f"{output_dir}/table",
        )
        return read_parquet(spark, f"{output_dir}/table", spark.table(table).schema)


def staged_quotes_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert all valid staged files into a new typed table by column position and return its rows."""
    output_dir = new_scratch_path(spark, "staged-append")
    with temporary_table_name(spark, "staged_quotes") as table:
        staged_files.append_staged_files(
            spark,
            QUOTE_FILES.path_in(data_dir),
            table,
            f"{output_dir}/rejected",
            f"{output_dir}/table",
        )
        return read_parquet(spark, f"{output_dir}/table", spark.table(table).schema)


def market_quotes_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all quote rows from the fetched market pages, including malformed rows with their error."""
    return pages.explode_quotes(
        pages.deduplicate_captures(
            pages.parse_captures(MARKET_PAGES.load(spark, data_dir))
        )
    )


def market_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the scraper's audit table: each capture's run time, load status and failure reason."""
    output_dir = new_scratch_path(spark, "market-audit")
    monitoring.audit_market_runs(spark, MARKET_PAGES.path_in(data_dir), output_dir)
    return spark.read.parquet(output_dir)


def market_schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which hourly scheduled captures loaded, failed or never ran."""
    return monitoring.compute_schedule_coverage(MARKET_PAGES.load(spark, data_dir))


def market_table_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the table layouts served by each market site and when they were seen."""
    return monitoring.summarize_table_layouts(MARKET_PAGES.load(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types and count missing values per staged file to detect schema drift."""
    return staged_files.infer_column_types(QUOTE_FILES.load(spark, data_dir))


def latest_quote_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each symbol, rebuilt from the tick archive."""
    return timeline.get_latest_quotes(QUOTE_TICKS.load(spark, data_dir))


def quote_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the first stored quote for each symbol that has a price history."""
    return timeline.look_up_quotes(
        PRICE_ROWS.load(spark, data_dir), LIVE_MARKET.load(spark, data_dir)
    )


def quote_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quote version table, with one row per change to a symbol's quote."""
    output_dir = new_scratch_path(spark, "quote-versions")
    timeline.store_quote_versions(spark, QUOTE_TICKS.path_in(data_dir), output_dir)
    return spark.read.parquet(output_dir)


def market_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's quote as of each scheduled capture time."""
    return timeline.get_quotes_as_of_slots(QUOTE_TICKS.load(spark, data_dir))


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one OHLCV bar per symbol and trading day, partitioned by day."""
    output_dir = new_scratch_path(spark, "daily-bars")
    trading_days.store_daily_bars(spark, QUOTE_TICKS.path_in(data_dir), output_dir)
    return trading_days.open_daily_bars(spark, output_dir).read()


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing, declining and unchanged symbols per trading day and sector."""
    return trading_days.compute_sector_breadth(
        QUOTE_TICKS.load(spark, data_dir), LIVE_MARKET.load(spark, data_dir)
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each trading day."""
    return trading_days.get_top_movers(QUOTE_TICKS.load(spark, data_dir))


def close_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's last polled price with the published close."""
    daily_prices = build_daily_prices(PRICE_ROWS.load(spark, data_dir))
    return trading_days.reconcile_closes(
        QUOTE_TICKS.load(spark, data_dir), daily_prices
    )


def quote_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late, incomplete and invalid ticks per symbol."""
    return quality.count_quality_issues(QUOTE_TICKS.load(spark, data_dir))


def quote_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices more than twice or less than half their daily median, e.g. from misplaced decimal points."""
    return quality.find_outlier_ticks(QUOTE_TICKS.load(spark, data_dir))


def stale_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored quotes whose symbol has had no ticks for over a week."""
    return quality.find_stale_documents(
        LIVE_MARKET.load(spark, data_dir), QUOTE_TICKS.load(spark, data_dir)
    )


def upsert_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which symbols and fields would change if the tick archive were upserted."""
    return quality.preview_upsert(
        LIVE_MARKET.load(spark, data_dir), QUOTE_TICKS.load(spark, data_dir)
    )


def approx_daily_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol and capture counts per day, per week and overall."""
    return profile.estimate_distinct_counts_per_period(
        QUOTE_TICKS.load(spark, data_dir)
    )


def approx_quote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, middle and upper price quantiles for each symbol."""
    return profile.estimate_price_quantiles(QUOTE_TICKS.load(spark, data_dir))


def frequent_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently polled symbols and their share of the tick archive."""
    return profile.find_heavy_hitter_symbols(QUOTE_TICKS.load(spark, data_dir))
