"""The page store holds one row per fetch. A URL's latest page is its most recent successful fetch."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.clock import time_bucket
from gleanery.functions.html import Extractor, extract
from gleanery.functions.urls import host_of
from gleanery.operators.joins import salted_join
from gleanery.operators.keyed import get_latest_per_key
from gleanery.operators.sequences import with_lag_and_lead
from gleanery.sources.scratch import materialize

IS_SUCCESSFUL_FETCH = "coalesce(http_status < 400, false) AND html IS NOT NULL"
FETCH_ORDER = ("fetched_at", "page_id")


def parse_latest_pages(
    web_pages: DataFrame,
    extractor: Extractor,
    filter_expr: str = "true",
    **columns: Column,
) -> DataFrame:
    """Return the latest pages matching the SQL ``filter_expr``, with the ``extractor`` output as ``content``.

    If given, ``columns`` are derived from the URL and content and replace ``content``. Parsing runs before
    deduplication, so only the parsed result is shuffled. Fetches that do not match the filter are not
    parsed, but are included in deduplication because they may supersede a matching fetch.
    """
    successful_df = web_pages.filter(IS_SUCCESSFUL_FETCH).withColumn(
        "is_wanted", F.expr(filter_expr)
    )
    content = extract(F.expr("if(is_wanted, html, NULL)"), extractor).alias("content")
    parsed_df = successful_df.select(
        "url", "page_kind", "facet_no", "is_start", *FETCH_ORDER, "is_wanted", content
    )
    if columns:
        parsed_df = parsed_df.withColumns(columns).drop("content")
    return (
        get_latest_per_key(parsed_df, ["url"], FETCH_ORDER)
        .filter("is_wanted")
        .drop("is_wanted", *FETCH_ORDER)
    )


def summarize_page_changes(
    web_pages: DataFrame, bucket_width: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return the number of changes between consecutive successful fetches and the last change time per URL.

    Pages are compared by SHA-256 digest. No task holds more than ``bucket_width`` of one URL's fetches.
    """
    digests_df = web_pages.filter(IS_SUCCESSFUL_FETCH).selectExpr(
        "url", *FETCH_ORDER, "unhex(sha2(html, 256)) AS digest"
    )
    bucket = time_bucket("fetched_at", bucket_width)
    fetches_df = with_lag_and_lead(
        materialize(digests_df, "digests"), ["url"], FETCH_ORDER, bucket, "digest"
    )
    return fetches_df.groupBy("url").agg(
        F.expr("count(*) AS n_fetches"),
        F.expr("count(DISTINCT digest) AS n_versions"),
        F.expr("count_if(digest != previous) AS n_changes"),
        F.expr("max(if(digest != previous, fetched_at, NULL)) AS last_changed_at"),
        F.max_by("page_id", F.struct(*FETCH_ORDER)).alias("current_page_id"),
    )


def summarize_fetch_health(web_pages: DataFrame) -> DataFrame:
    """Count successful, throttled, unanswered and later recovered fetches per host and UTC day."""
    outcomes_df = web_pages.selectExpr(
        "url", *FETCH_ORDER, "http_status", f"{IS_SUCCESSFUL_FETCH} AS is_good"
    )
    outcomes_df = materialize(outcomes_df, "outcomes")
    last_success_df = (
        outcomes_df.filter("is_good")
        .groupBy("url")
        .agg(F.expr("max(fetched_at) AS last_good_at"))
    )
    failures_df = salted_join(
        outcomes_df.filter("NOT is_good"),
        last_success_df,
        ["url"],
        spread_by=["page_id"],
        how="left",
    )
    fetches_df = outcomes_df.filter("is_good").unionByName(
        failures_df, allowMissingColumns=True
    )
    return fetches_df.groupBy(
        host_of("url").alias("host"), F.expr("date(fetched_at) AS fetch_date")
    ).agg(
        F.expr("count(*) AS n_fetches"),
        F.expr("count(DISTINCT url) AS n_urls"),
        F.expr("count_if(is_good) AS n_good"),
        F.expr("count_if(http_status = 429) AS n_throttled"),
        F.expr("count_if(http_status IS NULL) AS n_no_answer"),
        F.expr("count_if(last_good_at > fetched_at) AS n_recovered"),
    )
