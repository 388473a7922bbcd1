"""Link analysis for stored pages: link graph, crawl frontier, link depth and pagination chains."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.html import (
    TEXT,
    Selector,
    attribute,
    find_all,
    by_exact_class,
    first,
    record,
)
from gleanery.functions.text import shown_text
from gleanery.functions.urls import is_web_url, resolve_url, strip_fragment
from gleanery.operators.chains import traverse_chains
from gleanery.operators.distances import multi_source_shortest_paths
from gleanery.plans.web.store import IS_SUCCESSFUL_FETCH, parse_latest_pages
from gleanery.sources.files import overwrite_parquet, require_disjoint_paths
from gleanery.sources.scratch import materialize
from gleanery.sources.tables import WEB_PAGES

ANCHOR = Selector("a", "href")
NEXT_LINK_EXTRACTOR = first(
    by_exact_class("a", "lister-page-next next-page"), attribute("href")
)
IS_MOVIE_LIST = "page_kind = 'movie_list'"


def extract_links(web_pages: DataFrame) -> DataFrame:
    """Return the raw href, absolute URL and anchor text of every link in the latest version of each page."""

    def build_link_struct(link: Column) -> Column:
        target_url = resolve_url("url", link["href"])
        anchor_text = shown_text(link["label"])
        return F.struct(
            link["href"].alias("href"),
            target_url.alias("target_url"),
            anchor_text.alias("anchor_text"),
        )

    extractor = find_all(ANCHOR, record(href=attribute("href"), label=TEXT))
    pages_df = parse_latest_pages(
        web_pages, extractor, links=F.transform("content", build_link_struct)
    )
    return pages_df.selectExpr("url", "posexplode(links) AS (pos, link)").select(
        "url", "pos", "link.*"
    )


def build_link_graph(web_pages: DataFrame) -> DataFrame:
    """Return the latest pages with their distinct link ``targets``, with URL fragments stripped."""
    targets = F.transform(
        F.array_distinct("content"),
        lambda href: strip_fragment(resolve_url("url", href)),
    )
    return parse_latest_pages(
        web_pages,
        find_all(ANCHOR, attribute("href")),
        targets=F.array_distinct(targets),
    )


def find_unvisited_urls(web_pages: DataFrame) -> DataFrame:
    """Return linked web URLs that have no successful fetch, with referrer statistics and failure counts."""
    links_df = (
        build_link_graph(web_pages)
        .selectExpr("url", "explode(targets) AS target_url")
        .filter(is_web_url("target_url"))
    )
    targets_df = links_df.groupBy("target_url").agg(
        F.expr("count(*) AS n_referrers"), F.expr("min(url) AS first_referrer")
    )
    attempts_df = web_pages.groupBy(F.expr("url AS target_url")).agg(
        F.expr("count(*) AS n_failed"),
        F.expr(f"bool_or({IS_SUCCESSFUL_FETCH}) AS is_stored"),
    )
    frontier_df = targets_df.join(attempts_df, "target_url", "left").filter(
        "is_stored IS NOT TRUE"
    )
    return frontier_df.drop("is_stored").fillna({"n_failed": 0})


def store_frontier(spark: SparkSession, pages_path: str, output_path: str) -> int:
    """Overwrite the crawl frontier with the unvisited URLs and return their count."""
    require_disjoint_paths(spark, pages_path, output_path)
    return overwrite_parquet(
        find_unvisited_urls(WEB_PAGES.read(spark, pages_path)), output_path
    )


def compute_link_depths(web_pages: DataFrame) -> DataFrame:
    """Return each page's nearest start page and its link distance from it; both are null if unreachable."""
    graph_df = materialize(
        build_link_graph(web_pages).withColumnRenamed("url", "node"), "link-graph"
    )
    return graph_df.join(multi_source_shortest_paths(graph_df), "node").selectExpr(
        "node AS url", "page_kind", "distance AS link_depth", "origin AS start_url"
    )


def build_next_link_chains(web_pages: DataFrame) -> DataFrame:
    """Return the pagination chain of listing pages for each start page, with page numbers and the end reason."""
    listings_df = parse_latest_pages(web_pages, NEXT_LINK_EXTRACTOR, IS_MOVIE_LIST)
    links_df = listings_df.select(
        F.expr("url AS node"),
        resolve_url("url", "content").alias("successor"),
        "is_start",
    )
    links_df = materialize(links_df, "next-links")
    reachable_df = traverse_chains(
        links_df.filter("is_start").selectExpr("node AS origin", "node"), links_df
    )
    pages_df = reachable_df.join(links_df, "node")
    successors_df = pages_df.selectExpr(
        "origin", "node AS successor", "hops AS successor_hops"
    )
    return pages_df.join(successors_df, ["origin", "successor"], "left").selectExpr(
        "origin AS start_url",
        "hops + 1 AS page_no",
        "node AS url",
        "successor AS next_url",
        """CASE WHEN successor IS NULL THEN 'no_next'
                WHEN successor_hops IS NULL THEN 'not_captured'
                WHEN successor_hops <= hops THEN 'cycle' END AS end_reason""",
    )
