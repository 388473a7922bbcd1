"""Page store reports that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions.html import by_exact_class, tag
from gleanery.plans.web import elements, links, store
from gleanery.sources.scratch import new_scratch_path
from gleanery.sources.tables import MARKET_PAGES, PAGES, WEB_PAGES


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the body rows of all HTML tables in the captured market pages, regardless of layout."""
    return elements.extract_table_rows(MARKET_PAGES.load(spark, data_dir), "capture_id")


def html_select_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the titles, headings, footers and advertisements from arbitrary web pages."""
    selectors = {
        "title": tag("title"),
        "h1": tag("h1"),
        "footer": tag("footer"),
        "ad": by_exact_class(None, "ad"),
    }
    return elements.select_text(PAGES.load(spark, data_dir), "page_id", selectors)


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links extracted from the page store."""
    return links.extract_links(WEB_PAGES.load(spark, data_dir))


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return the URLs needed to resume an interrupted crawl."""
    output_path = new_scratch_path(spark, "frontier")
    links.store_frontier(spark, WEB_PAGES.path_in(data_dir), output_path)
    return spark.read.parquet(output_path)


def crawl_next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pagination chain of listing pages for each start page."""
    return links.build_next_link_chains(WEB_PAGES.load(spark, data_dir))


def crawl_link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored page's link distance from the nearest start page."""
    return links.compute_link_depths(WEB_PAGES.load(spark, data_dir))


def page_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize changes between fetches to identify pages that need to be scraped again."""
    return store.summarize_page_changes(WEB_PAGES.load(spark, data_dir))


def fetch_health_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed, throttled and recovered fetches per host and day."""
    return store.summarize_fetch_health(WEB_PAGES.load(spark, data_dir))
