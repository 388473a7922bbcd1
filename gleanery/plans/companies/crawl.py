"""Crawl a live company directory into the page store."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.html import attribute, find_all, extract, first
from gleanery.functions.text import shown_text
from gleanery.functions.urls import resolve_url
from gleanery.plans.companies.directory import (
    COMPANY_DOMAIN_SELECTOR,
    COMPANY_LINK_SELECTOR,
    FIRST_FACET,
    LAST_FACET,
    Export,
    export_directory,
)
from gleanery.plans.web.fetching import fetch_into_store
from gleanery.plans.web.store import parse_latest_pages
from gleanery.sources.files import append_parquet, create_empty_df
from gleanery.sources.folders import exists
from gleanery.sources.http import Client
from gleanery.sources.scratch import materialize
from gleanery.sources.tables import WEB_PAGES

_log = logging.getLogger(__name__)


def fetch_directory(
    listings: DataFrame,
    pages_path: str,
    client: Client,
    first_facet: int = FIRST_FACET,
    last_facet: int = LAST_FACET,
) -> int:
    """Fetch the ``listings`` (``url``, ``facet_no``) in the facet range, then the company pages they link to.

    Returns the number of requests. Each URL is requested at most once per run, and is skipped if the store
    already has a successful response for it.
    """
    spark = listings.sparkSession
    if not exists(spark, pages_path):
        append_parquet(create_empty_df(spark, WEB_PAGES.schema), pages_path)
    listings_in_range = listings.filter(
        F.col("facet_no").between(first_facet, last_facet)
    )
    listings = materialize(listings_in_range.select("url", "facet_no"), "listings")
    n_requests = fetch_into_store(listings, pages_path, client, "facet")

    targets = F.transform("content", lambda href: resolve_url("url", href))
    href_extractor = find_all(COMPANY_LINK_SELECTOR, attribute("href"))
    pages = parse_latest_pages(
        WEB_PAGES.read(spark, pages_path),
        href_extractor,
        "page_kind = 'facet'",
        targets=targets,
    )
    company_urls = pages.join(listings, "url", "left_semi").selectExpr(
        "explode(targets) AS url", "int(NULL) AS facet_no"
    )
    n_requests += fetch_into_store(
        company_urls.distinct().join(listings, "url", "left_anti"),
        pages_path,
        client,
        "company",
    )
    _log.info("Sent %d requests", n_requests)
    return n_requests


def crawl_directory(
    spark: SparkSession,
    listing_urls: list[str],
    pages_path: str,
    output_path: str,
    rejects_path: str,
    client: Client,
    first_facet: int = FIRST_FACET,
    last_facet: int = LAST_FACET,
) -> Export:
    """Crawl a live directory into a page store and export its companies. A URL's 0-based index is its facet number."""
    listings = spark.createDataFrame(
        list(enumerate(listing_urls)), "facet_no int, url string"
    )
    fetch_directory(listings, pages_path, client, first_facet, last_facet)
    return export_directory(
        spark, pages_path, output_path, rejects_path, first_facet, last_facet
    )


def extract_fetch_domains(web_pages: DataFrame) -> DataFrame:
    """Return every fetch with its extracted ``domain_name``, which is null for non-company pages."""
    domain = extract(
        F.expr("if(page_kind = 'company', html, NULL)"), first(COMPANY_DOMAIN_SELECTOR)
    )
    fetches = web_pages.select(
        "url",
        "page_kind",
        "facet_no",
        "http_status",
        "html",
        domain.alias("domain_name"),
    )
    return fetches.withColumn("domain_name", shown_text("domain_name"))
