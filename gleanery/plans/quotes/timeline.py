"""Latest quotes, as-of lookups and change history per symbol."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions import clock
from gleanery.operators.joins import forward_fill
from gleanery.operators.keyed import get_first_per_key, get_latest_per_key
from gleanery.operators.partitioning import is_hot_key
from gleanery.operators.sequences import collapse_consecutive_runs
from gleanery.plans.quotes import QUOTE_FIELDS, QUOTE_NUMERIC_FIELDS, QUOTE_ORDER
from gleanery.plans.quotes.ticks import filter_priced_ticks, with_finite_prices
from gleanery.sources.files import overwrite_parquet, require_disjoint_paths
from gleanery.sources.tables import QUOTE_TICKS


def get_latest_quotes(ticks: DataFrame) -> DataFrame:
    """Return each symbol's latest tick and distinct tick count. Nulls are not filled from older ticks."""
    distinct_ticks = (
        ticks.filter("symbol IS NOT NULL")
        .select(*QUOTE_FIELDS, *QUOTE_ORDER)
        .distinct()
    )
    latest_ticks = get_latest_per_key(
        distinct_ticks, ["symbol"], QUOTE_ORDER, F.expr("count(*) AS n_ticks")
    )
    return with_finite_prices(latest_ticks).select(
        "symbol", "capture_id", "captured_at", *QUOTE_NUMERIC_FIELDS, "n_ticks"
    )


def look_up_quotes(symbols: DataFrame, documents: DataFrame) -> DataFrame:
    """Left join each distinct symbol in ``symbols`` to its first stored document."""
    first_documents = get_first_per_key(
        documents.select("doc_no", *QUOTE_FIELDS, "sector"), ["symbol"], ["doc_no"]
    )
    joined = (
        symbols.select("symbol")
        .distinct()
        .join(first_documents.withColumn("is_found", F.lit(True)), "symbol", "left")
    )
    return with_finite_prices(joined).selectExpr(
        "symbol",
        "is_found IS NOT NULL AS is_found",
        "doc_no",
        *QUOTE_NUMERIC_FIELDS,
        "sector",
    )


def build_quote_versions(
    ticks: DataFrame, bucket_width: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Build the SCD Type 2 history that upserts discard: one version per change, with its validity interval.

    Hot symbols are split into time buckets to reduce skew. ``bucket_width`` does not affect the result.
    """
    distinct_ticks = (
        ticks.filter("symbol IS NOT NULL")
        .select(*QUOTE_FIELDS, *QUOTE_ORDER)
        .distinct()
    )
    bucket_id = F.when(
        is_hot_key(ticks, ["symbol"]), clock.time_bucket("captured_at", bucket_width)
    ).otherwise(0)
    runs = collapse_consecutive_runs(
        with_finite_prices(distinct_ticks),
        ["symbol"],
        QUOTE_ORDER,
        bucket_id,
        QUOTE_NUMERIC_FIELDS,
    )
    return runs.selectExpr(
        "symbol",
        "run_no AS version_no",
        "starts_at AS valid_from",
        "next_starts_at AS valid_to",
        *QUOTE_NUMERIC_FIELDS,
        "n_rows AS n_ticks",
    )


def store_quote_versions(spark: SparkSession, ticks_path: str, output_path: str) -> int:
    """Rebuild the quote version table from the tick archive and return the number of versions."""
    require_disjoint_paths(spark, ticks_path, output_path)
    return overwrite_parquet(
        build_quote_versions(QUOTE_TICKS.read(spark, ticks_path)), output_path
    )


def get_quotes_as_of_slots(ticks: DataFrame) -> DataFrame:
    """Return each symbol's latest priced quote as of every scheduled capture time in the archive's range.

    Keeps the latest tick at or before each slot, then forward-fills slots that have no new ticks.
    """
    last_slot = (
        ticks.agg(F.max("captured_at").alias("now"))
        .select(clock.floor_slot_index("now"))
        .scalar()
    )
    slotted_ticks = filter_priced_ticks(ticks).select(
        "symbol",
        *QUOTE_ORDER,
        "ltp",
        "quantity",
        clock.ceil_slot_index("captured_at").alias("first_slot"),
    )
    latest_per_slot = get_latest_per_key(
        slotted_ticks, ["symbol", "first_slot"], QUOTE_ORDER
    )
    filled_quotes = forward_fill(
        latest_per_slot, ["symbol"], "first_slot", last_slot, "slot_no"
    )
    return filled_quotes.withColumn(
        "slot_at", clock.slot_timestamp("slot_no")
    ).selectExpr("slot_at", "symbol", "captured_at AS quoted_at", "ltp", "quantity")
