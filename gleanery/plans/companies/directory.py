"""Extract company names from directory listings and join them to the domains on their detail pages."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.html import attribute, find_all, by_exact_class, first, record
from gleanery.functions.text import shown_text
from gleanery.functions.urls import resolve_url
from gleanery.operators.joins import salted_join
from gleanery.plans.web.store import parse_latest_pages
from gleanery.sources.files import (
    overwrite_csv,
    overwrite_parquet,
    require_disjoint_paths,
)
from gleanery.sources.scratch import materialize
from gleanery.sources.tables import WEB_PAGES

_log = logging.getLogger(__name__)

# Site-specific HTML selectors, the range of facets that list companies, and the CSV export header.
COMPANY_NAME_SELECTOR = by_exact_class(None, "CBY8yVfV0he1Zbv9Zwjx")
COMPANY_LINK_SELECTOR = by_exact_class("a", "WxyYeI15LZ5U_DOM0z8F")
COMPANY_DOMAIN_SELECTOR = by_exact_class("div", "inline-block group-hover:underline")
FIRST_FACET, LAST_FACET = 8, 46
EXPORT_HEADER = ("Company Name", "Domain Name")

# The domain selector can only match if the page contains its class verbatim or has an HTML entity in a class attribute.
_ENTITY_IN_CLASS_PATTERN = r"(?i)class\s*+=\s*+[\x22\x27]?+[^\x22\x27>&]*+&"
_DOMAIN_PREFILTER_SQL = f"contains(html, '{COMPANY_DOMAIN_SELECTOR.equals}') OR html RLIKE r'{_ENTITY_IN_CLASS_PATTERN}'"

_DIRECTORY_PAGE_EXTRACTOR = record(
    names=find_all(COMPANY_NAME_SELECTOR),
    hrefs=find_all(COMPANY_LINK_SELECTOR, attribute("href")),
    domain=first(COMPANY_DOMAIN_SELECTOR),
)


class Export(NamedTuple):
    """The exported companies with their source listing and position, plus export and reject counts."""

    rows: DataFrame
    n_companies: int
    n_rejected_listings: int


def parse_directory_pages(web_pages: DataFrame, predicate: str = "true") -> DataFrame:
    """Parse and materialize company ``names``, link ``targets`` and ``domain_name`` for the latest pages matching ``predicate``."""
    pages = parse_latest_pages(
        web_pages,
        _DIRECTORY_PAGE_EXTRACTOR,
        predicate,
        names=F.transform("content.names", shown_text),
        targets=F.transform("content.hrefs", lambda href: resolve_url("url", href)),
        domain_name=shown_text("content.domain"),
    )
    return materialize(pages, "directory")


def scan_facets(directory_pages: DataFrame) -> DataFrame:
    """Return the listing pages, with ``is_paired`` indicating whether their name and link counts match."""
    return directory_pages.filter("page_kind = 'facet'").selectExpr(
        "url AS listing_url",
        "facet_no",
        "bigint(size(names)) AS n_names",
        "bigint(size(targets)) AS n_links",
        "size(names) = size(targets) AS is_paired",
        "names",
        "targets",
    )


def extract_listed_companies(
    listings: DataFrame, directory_pages: DataFrame
) -> DataFrame:
    """Return one row per listing link, with the name at the same position and the linked page's domain."""
    links = listings.selectExpr("*", "posexplode(targets) AS (pos, url)").selectExpr(
        "listing_url", "facet_no", "pos", "get(names, pos) AS company_name", "url"
    )
    detail_pages = directory_pages.selectExpr("url", "domain_name", "true AS has_page")
    # Salt the join: featured companies are linked from a large share of listings, which skews the join key.
    return salted_join(
        links, detail_pages, ["url"], spread_by=["listing_url", "pos"], how="left"
    ).drop("url")


def audit_name_link_pairing(web_pages: DataFrame) -> DataFrame:
    """Count each listing's names, links, and links whose target page is missing or has no domain."""
    directory_pages = parse_directory_pages(web_pages)
    listings = scan_facets(directory_pages)
    unresolved_counts = (
        extract_listed_companies(listings, directory_pages)
        .filter("domain_name IS NULL")
        .groupBy("listing_url")
        .agg(
            F.expr("count_if(has_page IS NULL) AS n_no_page"),
            F.expr("count(has_page) AS n_no_domain"),
        )
    )
    audit = listings.drop("names", "targets").join(
        unresolved_counts, "listing_url", "left"
    )
    return audit.fillna({"n_no_page": 0, "n_no_domain": 0})


def export_directory(
    spark: SparkSession,
    pages_path: str,
    output_path: str,
    rejects_path: str,
    first_facet: int = FIRST_FACET,
    last_facet: int = LAST_FACET,
) -> Export:
    """Export the name and domain of every company listed under a range of facets as CSV.

    Listings with mismatched name and link counts cannot be paired reliably and are written to ``rejects_path``.
    Only listings in the facet range and pages that may contain a domain are parsed.
    """
    require_disjoint_paths(spark, pages_path, output_path, rejects_path)
    facet_filter = (
        f"page_kind = 'facet' AND facet_no BETWEEN {first_facet:d} AND {last_facet:d}"
    )
    directory_pages = parse_directory_pages(
        WEB_PAGES.read(spark, pages_path), f"{facet_filter} OR {_DOMAIN_PREFILTER_SQL}"
    )
    listings = scan_facets(directory_pages.filter(facet_filter))
    rejected = (
        listings.filter("NOT is_paired")
        .drop("is_paired")
        .withColumn("reason", F.lit("unequal_counts"))
    )
    n_rejected = overwrite_parquet(rejected, rejects_path)
    companies = materialize(
        extract_listed_companies(listings.filter("is_paired"), directory_pages).drop(
            "has_page"
        ),
        "companies",
    )
    n_companies = overwrite_csv(
        companies.select("company_name", "domain_name").toDF(*EXPORT_HEADER),
        output_path,
    )
    _log.info(
        "Exported %d companies; %d listings were rejected", n_companies, n_rejected
    )
    return Export(companies, n_companies, n_rejected)
