"""Entry points that run the price history jobs and reports on the tables in a data directory.

Jobs write to a new scratch directory and return their output as a DataFrame.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gleanery.plans.prices import FEATURES, cleaning, jobs, models, pages, series
from gleanery.sources.scratch import new_scratch_path
from gleanery.sources.tables import HISTORY_PAGES, PRICE_ROWS

HOLDOUT_START_DATE = date(2024, 1, 15)


def _load_daily_prices(spark: SparkSession, data_dir: str, *numbers: str) -> DataFrame:
    return series.build_daily_prices(PRICE_ROWS.load(spark, data_dir), *numbers)


def price_history_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five features of every complete daily row from history pages via a staged CSV."""
    scratch_dir = new_scratch_path(spark, "price-etl")
    pages_path = HISTORY_PAGES.path_in(data_dir)
    jobs.run_price_history_etl(
        spark,
        pages_path,
        f"{scratch_dir}/staged",
        f"{scratch_dir}/clean",
        f"{scratch_dir}/rejected",
    )
    return jobs.read_clean_features(spark, f"{scratch_dir}/clean")


def price_history_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw eleven-field rows from history pages, with their page and row positions."""
    scratch_dir = new_scratch_path(spark, "price-collect")
    jobs.collect_price_rows(
        spark,
        HISTORY_PAGES.path_in(data_dir),
        f"{scratch_dir}/rows",
        f"{scratch_dir}/rejected",
    )
    return spark.read.parquet(f"{scratch_dir}/rows")


def price_history_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged price rows that pass validation, as typed features with their date."""
    scratch_dir = new_scratch_path(spark, "price-clean")
    jobs.clean_price_rows(
        spark,
        PRICE_ROWS.path_in(data_dir),
        f"{scratch_dir}/clean",
        f"{scratch_dir}/rejected",
    )
    return spark.read.parquet(f"{scratch_dir}/clean")


def price_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new crawl into the daily prices and return the table with each row's merge action."""
    scratch_dir = new_scratch_path(spark, "price-merge")
    pages_path = HISTORY_PAGES.path_in(data_dir)
    seed_path = PRICE_ROWS.path_in(data_dir)
    jobs.merge_price_history(
        spark, pages_path, f"{scratch_dir}/prices", f"{scratch_dir}/rejected", seed_path
    )
    return jobs.read_daily_prices(spark, f"{scratch_dir}/prices")


def history_page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the history pages that need to be recaptured for each symbol."""
    return pages.compute_page_coverage(
        pages.parse_history_pages(HISTORY_PAGES.load(spark, data_dir))
    )


def price_history_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by pagination lag from the staged price rows."""
    return cleaning.drop_duplicate_rows(PRICE_ROWS.load(spark, data_dir))


def price_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and malformed values per symbol and field."""
    return cleaning.audit_nulls(PRICE_ROWS.load(spark, data_dir))


def price_history_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five clean rows for each symbol."""
    return cleaning.get_first_rows_per_symbol(
        cleaning.get_clean_rows(
            cleaning.validate_rows(PRICE_ROWS.load(spark, data_dir))
        )
    )


def price_window_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily prices with the previous close, rank, cumulative volume and rolling aggregates."""
    return series.compute_window_fields(_load_daily_prices(spark, data_dir, "volume"))


def price_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose reported previous close or change indicates missing rows or a price adjustment."""
    return series.find_continuity_breaks(
        _load_daily_prices(
            spark, data_dir, "previous_close", "price_change", "percent_change"
        )
    )


def price_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's closing prices, back-adjusted for splits and bonus issues."""
    return series.compute_adjusted_closes(PRICE_ROWS.load(spark, data_dir))


def price_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each symbol's daily series against the trading calendar."""
    return series.fill_gaps(_load_daily_prices(spark, data_dir))


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily prices into calendar-month bars with monthly returns."""
    return series.build_monthly_bars(
        _load_daily_prices(
            spark, data_dir, "high_price", "low_price", "volume", "turnover"
        )
    )


def price_exponential_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fast and slow exponential moving averages (EMA) of each symbol's closing prices."""
    return series.compute_exponential_averages(
        _load_daily_prices(spark, data_dir), periods=(12, 26)
    )


def symbol_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility, beta and maximum drawdown per symbol."""
    return series.compute_risk_profile(_load_daily_prices(spark, data_dir))


def symbol_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential growth trend for each symbol."""
    return series.fit_growth_trends(_load_daily_prices(spark, data_dir))


def next_close_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next closing price for each day in the holdout period."""
    prices_df = _load_daily_prices(spark, data_dir, *FEATURES)
    model_path = new_scratch_path(spark, "next-close-model")
    return models.forecast_next_close(
        prices_df, HOLDOUT_START_DATE, model_path
    ).predictions


def price_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a higher next close for each day in the holdout period."""
    prices_df = _load_daily_prices(spark, data_dir, *FEATURES)
    model_path = new_scratch_path(spark, "direction-model")
    return models.predict_direction(
        prices_df, HOLDOUT_START_DATE, model_path
    ).predictions


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four trading styles."""
    styles_df = models.compute_trading_styles(
        _load_daily_prices(spark, data_dir, "percent_change", "volume")
    )
    return models.cluster_styles(styles_df, new_scratch_path(spark, "style-centres"))
