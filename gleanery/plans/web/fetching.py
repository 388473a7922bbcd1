"""Fetch web pages on the executors.

Requests have side effects, so responses are persisted before anything reads them. A restarted job
requests only the URLs missing from its store. Requests are repeated only when a task fails midway.
"""

import logging
import math
import re
import uuid
from collections.abc import Iterator
from itertools import count
from urllib.parse import urljoin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.html import Extractor
from gleanery.functions.markup import ROOT_ELEMENT, Page
from gleanery.functions.urls import resolve_url
from gleanery.operators.keyed import select_new_rows
from gleanery.plans.web.links import NEXT_LINK_EXTRACTOR
from gleanery.plans.web.store import IS_SUCCESSFUL_FETCH
from gleanery.sources.files import append_parquet, read_parquet
from gleanery.sources.http import RESPONSE_SCHEMA, Client, run_requests
from gleanery.sources.scratch import materialize
from gleanery.sources.tables import WEB_PAGES

_log = logging.getLogger(__name__)

_CRAWLED_SCHEMA = f"{RESPONSE_SCHEMA}, next_href string, is_start boolean"
_CRAWL_STORE_SCHEMA = f"{WEB_PAGES.schema}, error string, agent_no int, next_url string, run_id string, wave_no int"

# Matches up to three trailing digits of the last number in a URL, which is the pagination counter.
_PAGE_NUMBER_PATTERN = "[0-9]{1,3}(?=[^0-9]*$)"

_URLS_PER_COMMIT = 1_000_000


def fetch_pages(
    urls: DataFrame,
    store_path: str,
    client: Client,
    urls_per_commit: int = _URLS_PER_COMMIT,
) -> DataFrame:
    """Fetch each distinct ``url`` that has no stored response yet, and return the full store.

    Responses are committed in batches of about ``urls_per_commit``, so an interruption loses at most one batch.
    """
    spark = urls.sparkSession
    stored_df = read_parquet(spark, store_path, RESPONSE_SCHEMA)
    for batch_df in _split_into_batches(
        select_new_rows(urls.select("url").dropna(), stored_df, ["url"]),
        urls_per_commit,
    ):
        append_parquet(client.get_all(batch_df), store_path)
    return read_parquet(spark, store_path, RESPONSE_SCHEMA)


def fetch_into_store(
    urls: DataFrame, pages_path: str, client: Client, page_kind: str
) -> int:
    """Fetch each ``url`` that has no successful fetch in the page store, and return the request count.

    Every response is stored with its ``facet_no``, including failures. Failed URLs are retried on the next call.
    """

    def fetch_url(url: str, facet_no: int | None) -> Iterator[dict]:
        yield client.get_page(url) | {"facet_no": facet_no, "is_start": False}

    stored_df = read_parquet(urls.sparkSession, pages_path, WEB_PAGES.schema).filter(
        IS_SUCCESSFUL_FETCH
    )
    requested_df = (
        urls.filter("url IS NOT NULL")
        .groupBy("url")
        .agg(F.expr("int(min(facet_no)) AS facet_no"))
    )
    schema = f"{RESPONSE_SCHEMA}, facet_no int, is_start boolean"
    n_fetched = 0
    for batch_df in _split_into_batches(
        requested_df.join(stored_df, "url", "left_anti"), _URLS_PER_COMMIT
    ):
        n_fetched += _append_pages(
            run_requests(batch_df, fetch_url, schema, client.concurrency),
            pages_path,
            page_kind,
        )
    return n_fetched


def fetch_frontier(
    spark: SparkSession,
    urls_path: str,
    pages_path: str,
    client: Client,
    page_kind: str = "company",
) -> int:
    """Fetch a stored URL list, such as the crawl frontier, into a page store and return the request count.

    The list must have a ``url`` or ``target_url`` column; ``facet_no`` is optional.
    """
    urls = spark.read.schema("url string, target_url string, facet_no int").parquet(
        urls_path
    )
    return fetch_into_store(
        urls.withColumn("url", F.coalesce("target_url", "url")),
        pages_path,
        client,
        page_kind,
    )


def _split_into_batches(pending_df: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    pending_df = materialize(pending_df, "pending-urls")
    n_batches = math.ceil(pending_df.count() / batch_size)
    batched_df = pending_df.withColumn("part", F.expr(f"pmod(crc32(url), {n_batches})"))
    if n_batches > 1:
        batched_df = materialize(batched_df.orderBy("part"), "pending-parts")
    return (
        batched_df.filter(f"part = {batch_no}").drop("part")
        for batch_no in range(n_batches)
    )


def _append_pages(responses_df: DataFrame, pages_path: str, page_kind: str) -> int:
    metadata_cols = {
        "page_id": F.xxhash64("url", "fetched_at"),
        "page_kind": F.lit(page_kind),
    }
    return append_parquet(responses_df.withColumns(metadata_cols), pages_path)


def crawl_sites(
    start_urls: DataFrame,
    store_path: str,
    client: Client,
    next_link_extractor: Extractor = NEXT_LINK_EXTRACTOR,
    page_kind: str = "movie_list",
) -> DataFrame:
    """Follow next links from each start ``url``, fetching each URL at most once, and return the full page store.

    Running one Spark job per page would be mostly idle time. Instead, URLs that differ only in the last
    three digits of their last number form a group (``family``) of at most 1,110 URLs. One task handles
    each group, knows which of its URLs are stored, and follows links while they stay in the group. Links
    that leave a group form the frontier of the next iteration (``wave_no``). Each iteration is committed.

    URLs with only failed fetches are retried once per run. Pages are stored under the link's target URL,
    including the fragment, because the loaders look them up by that URL.
    """

    def crawl_url_group(group_key: str, members: list[dict]) -> Iterator[dict]:
        visited_urls = {member["url"] for member in members if member["is_visited"]}
        seed_urls = {member["url"] for member in members if member["is_start"]}
        for member in members:
            url = member["url"]
            while (
                url is not None
                and url not in visited_urls
                and re.sub(_PAGE_NUMBER_PATTERN, "#", url) == group_key
            ):
                visited_urls.add(url)
                response = client.get_page(url) | {"is_start": url in seed_urls}
                href, url = _extract_next_link(response, next_link_extractor)
                yield response | {"next_href": href}

    spark = start_urls.sparkSession
    run_id = uuid.uuid4().hex
    stored_df = read_parquet(spark, store_path, _CRAWL_STORE_SCHEMA)
    # The success check scans the HTML column, so materialize it once instead of repeating it every iteration.
    successful_df = materialize(
        stored_df.filter(IS_SUCCESSFUL_FETCH).select("url"), "good-urls"
    )
    resume_urls_df = stored_df.selectExpr(
        "stack(2, next_url, false, if(is_start, url, NULL), true) AS (url, is_start)"
    )
    frontier_df = resume_urls_df.union(start_urls.selectExpr("url", "true")).join(
        successful_df, "url", "left_anti"
    )
    for iteration in count():
        frontier_df = materialize(
            frontier_df.filter("url IS NOT NULL").distinct(), "frontier"
        )
        if frontier_df.isEmpty():
            return stored_df
        groups_df = _get_pending_url_groups(
            frontier_df,
            successful_df.union(
                stored_df.filter(F.col("run_id") == run_id).select("url")
            ),
        )
        responses_df = run_requests(
            groups_df, crawl_url_group, _CRAWLED_SCHEMA, client.concurrency
        )
        metadata_cols = {
            "next_url": resolve_url("url", "next_href"),
            "run_id": F.lit(run_id),
            "wave_no": F.lit(iteration),
        }
        _log.info(
            "Fetched %d pages",
            _append_pages(
                responses_df.withColumns(metadata_cols), store_path, page_kind
            ),
        )

        stored_df = read_parquet(spark, store_path, _CRAWL_STORE_SCHEMA)
        fetched_df = stored_df.filter(
            (F.col("run_id") == run_id) & (F.col("wave_no") == iteration)
        )
        frontier_df = fetched_df.selectExpr(
            "next_url AS url", "false AS is_start"
        ).join(fetched_df, "url", "left_anti")


def _get_pending_url_groups(frontier_df: DataFrame, visited_df: DataFrame) -> DataFrame:
    """Return the frontier's URL groups that contain an unvisited URL, each with its known URLs.

    Visited URLs outside the frontier's groups are filtered out before aggregation.
    """
    group_key = F.regexp_replace("url", _PAGE_NUMBER_PATTERN, "#").alias("family")
    candidates_df = frontier_df.select(
        group_key, "url", "is_start", F.lit(False).alias("is_visited")
    )
    known_df = visited_df.select(group_key, "url", F.lit(False), F.lit(True)).join(
        candidates_df, "family", "left_semi"
    )
    flag_aggs = F.expr("bool_or(is_visited) AS is_visited"), F.expr(
        "bool_or(is_start) AS is_start"
    )
    members_df = candidates_df.union(known_df).groupBy("family", "url").agg(*flag_aggs)
    groups_df = members_df.groupBy("family").agg(
        F.expr("collect_list(struct(url, is_visited, is_start)) AS members")
    )
    return groups_df.filter("NOT array_min(members.is_visited)")


def _extract_next_link(
    response: dict, extractor: Extractor
) -> tuple[str | None, str | None]:
    """Return the next link's href and resolved URL, or ``(None, None)`` if it is missing or invalid."""
    href = (
        extractor.read(Page(response["html"]), ROOT_ELEMENT)
        if response.get("html")
        else None
    )
    try:
        return href, None if href is None else urljoin(response["url"], href)
    except ValueError:
        return None, None


def crawl_movie_lists(
    spark: SparkSession, start_urls: list[str], pages_path: str, client: Client
) -> int:
    """Crawl live movie listings into a page store, and return the store's total page count."""
    return crawl_sites(
        spark.createDataFrame(start_urls, "string").toDF("url"), pages_path, client
    ).count()


def capture_market_pages(
    spark: SparkSession, urls: list[str], pages_path: str, client: Client
) -> int:
    """Poll live market pages once and append the captures to the quote jobs' input directory."""
    captures_df = client.get_all(
        spark.createDataFrame(urls, "string").toDF("url").distinct()
    ).selectExpr(
        "xxhash64(url, fetched_at) AS capture_id",
        "url",
        "fetched_at AS captured_at",
        "fetched_at AS received_at",
        "http_status",
        "html",
    )
    return append_parquet(captures_df, pages_path)
