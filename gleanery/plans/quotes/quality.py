"""Data quality checks for the quote archive and the current-quote collection derived from it."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions import clock
from gleanery.operators.joins import salted_join
from gleanery.operators.keyed import get_first_per_key, get_latest_per_key, align_by_key
from gleanery.operators.partitioning import is_hot_key
from gleanery.operators.sequences import exact_median
from gleanery.plans.quotes import QUOTE_FIELDS, QUOTE_NUMERIC_FIELDS, QUOTE_ORDER
from gleanery.plans.quotes.ticks import (
    TICK_KEY,
    filter_priced_ticks,
    with_finite_prices,
)
from gleanery.sources.scratch import materialize

_QUALITY_CHECKS = {
    "n_incomplete": " OR ".join(f"{name} IS NULL" for name in QUOTE_NUMERIC_FIELDS),
    "n_inverted": "high_price < low_price",
    "n_out_of_range": "least(ltp, open_price) < low_price OR greatest(ltp, open_price) > high_price",
    "n_not_positive": "ltp <= 0 OR quantity <= 0",
}


def count_quality_issues(ticks: DataFrame) -> DataFrame:
    """Count duplicate, late, incomplete and invalid ticks per symbol."""
    flags = {"n_late": clock.is_late("captured_at", "received_at")}
    flags.update(
        {name: F.expr(condition) for name, condition in _QUALITY_CHECKS.items()}
    )
    distinct_ticks = (
        with_finite_prices(ticks)
        .withColumns(flags)
        .groupBy("symbol", *TICK_KEY, *flags)
        .count()
    )
    return distinct_ticks.groupBy("symbol").agg(
        F.expr("count(*) AS n_ticks"),
        F.expr("sum(count - 1) AS n_copies"),
        *(F.expr(f"count_if({name}) AS {name}") for name in flags),
    )


def find_outlier_ticks(
    ticks: DataFrame, factor: float = 2.0, min_ticks: int = 3
) -> DataFrame:
    """Return ticks priced more than ``factor`` times above or below their symbol's exact median for the local day.

    The median lies between the min and max, so it is only computed for days whose max/min ratio exceeds ``factor``.
    """
    keys = ["symbol", "local_date"]
    factor = float(factor)
    prices = filter_priced_ticks(ticks).select(
        *TICK_KEY, "symbol", clock.local_date("captured_at").alias("local_date"), "ltp"
    )
    wide_range_days = (
        prices.groupBy(*keys)
        .agg(F.expr(f"max(ltp) > min(ltp) * {factor} AS is_wide"))
        .filter("is_wide")
    )
    is_hot = is_hot_key(prices, keys)
    candidates = materialize(
        salted_join(prices.distinct(), wide_range_days, keys, TICK_KEY, is_hot=is_hot),
        "suspect-ticks",
    )
    price_bucket = F.expr("floor(200 * ln(ltp))")
    medians = exact_median(candidates, keys, "ltp", price_bucket).filter(
        F.col("n_rows") >= min_ticks
    )
    with_median = salted_join(candidates, medians, keys, TICK_KEY, is_hot=is_hot)
    outliers = with_median.filter(f"ltp > median * {factor} OR ltp < median / {factor}")
    return outliers.selectExpr(
        *TICK_KEY, *keys, "ltp", "median AS median_ltp", "ltp / median AS ratio"
    )


def find_stale_documents(
    documents: DataFrame, ticks: DataFrame, max_age: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Return documents whose symbol was never quoted, or last quoted more than ``max_age`` before the latest tick."""
    as_of = ticks.agg(F.max("captured_at")).scalar()
    last_seen = ticks.groupBy("symbol").agg(F.expr("max(captured_at) AS last_seen_at"))
    joined = salted_join(
        documents, last_seen, ["symbol"], spread_by=["doc_no"], how="left"
    ).withColumn("now", as_of)
    stale = joined.filter(
        F.isnull("last_seen_at")
        | (F.expr("now - last_seen_at") > clock.interval(max_age))
    )
    idle_days = clock.count_whole_intervals("last_seen_at", "now", timedelta(days=1))
    return stale.select(
        "doc_no", "symbol", "sector", "last_seen_at", idle_days.alias("idle_days")
    )


def preview_upsert(documents: DataFrame, ticks: DataFrame) -> DataFrame:
    """Dry-run an upsert of each symbol's latest tick and return the changes it would make to the collection."""
    stored = get_first_per_key(
        documents.filter("symbol IS NOT NULL").select("doc_no", *QUOTE_FIELDS),
        ["symbol"],
        ["doc_no"],
        F.expr("count(*) AS n_documents"),
    )
    quotes = ticks.filter("symbol IS NOT NULL").select(*QUOTE_FIELDS, *QUOTE_ORDER)
    incoming = get_latest_per_key(quotes, ["symbol"], QUOTE_ORDER)
    diff_exprs = ", ".join(
        f"if(stored.{name} <=> incoming.{name}, NULL, '{name}')"
        for name in QUOTE_NUMERIC_FIELDS
    )
    changed_fields = f"if(stored IS NULL OR incoming IS NULL, array(), array_compact(array({diff_exprs})))"
    aligned = align_by_key(
        with_finite_prices(stored), with_finite_prices(incoming), ["symbol"]
    )
    return aligned.withColumn("changed_fields", F.expr(changed_fields)).selectExpr(
        "symbol",
        """CASE WHEN stored IS NULL THEN 'insert'
                WHEN incoming IS NULL THEN 'untouched'
                WHEN size(changed_fields) = 0 THEN 'unchanged'
                ELSE 'update' END AS change_kind""",
        "changed_fields",
        "stored.ltp AS old_ltp",
        "incoming.ltp AS new_ltp",
        "coalesce(stored.n_documents, 0) AS n_documents",
    )
