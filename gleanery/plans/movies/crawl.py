"""Extract movie records from the cards on stored listing pages."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.clock import utc_now
from gleanery.functions.html import (
    find_all,
    by_exact_class,
    first,
    by_class,
    record,
    tag,
)
from gleanery.functions.numbers import (
    first_integer,
    grouped_long,
    parse_long_removing_literal,
)
from gleanery.functions.text import nth_line, strip_whitespace
from gleanery.functions.urls import resolve_url
from gleanery.operators.chains import traverse_chains
from gleanery.plans.movies import MOVIE_FIELDS
from gleanery.plans.movies.exports import movie_to_json
from gleanery.plans.web.links import IS_MOVIE_LIST, NEXT_LINK_EXTRACTOR
from gleanery.plans.web.store import parse_latest_pages
from gleanery.sources.files import append_new, append_parquet, collection_path
from gleanery.sources.folders import exists
from gleanery.sources.scratch import materialize
from gleanery.sources.tables import MOVIES, WEB_PAGES

_log = logging.getLogger(__name__)

# HTML selectors for each field of a movie card.
CARD_EXTRACTOR = find_all(
    by_class("div", "lister-item-content"),
    record(
        rank=first(by_class("span", "lister-item-index")),
        name=first(by_class("h3", "lister-item-header"), first(tag("a"))),
        year=first(by_exact_class("span", "lister-item-year text-muted unbold")),
        runtime=first(by_class("span", "runtime")),
        genre=first(by_class("span", "genre")),
        rating=first(tag("strong")),
        votes=first(by_class("p", "sort-num_votes-visible")),
    ),
)

# Crawled movies also record their source page and card number.
COLLECTION_SCHEMA = f"{MOVIES.schema}, url string, card_no int"
_CARD_KEY = ("url", "card_no")


def parse_listing_pages(web_pages: DataFrame) -> DataFrame:
    """Parse the latest version of each movie listing page into typed ``cards`` and a ``next_url``."""
    columns = {
        "cards": F.transform("content.cards", _parse_card),
        "next_url": resolve_url("url", "content.next_href"),
    }
    pages = parse_latest_pages(
        web_pages,
        record(cards=CARD_EXTRACTOR, next_href=NEXT_LINK_EXTRACTOR),
        IS_MOVIE_LIST,
        **columns,
    )
    return pages.select("url", "is_start", *columns)


def _parse_card(card: Column) -> Column:
    return F.struct(
        parse_long_removing_literal(card["rank"], ".").alias("list_rank"),
        card["name"].alias("movie_name"),
        first_integer(card["year"]).alias("release_year"),
        parse_long_removing_literal(card["runtime"], " min").alias("duration_in_min"),
        strip_whitespace(card["genre"]).alias("genre"),
        card["rating"].alias("rating"),
        grouped_long(nth_line(card["votes"], 2)).alias("vote_count"),
    )


def extract_movie_records(listings: DataFrame) -> DataFrame:
    """Return one record per card. ``error`` names the first missing or invalid field; the others are still populated."""
    error_cases = " ".join(
        f"WHEN card.{name} IS NULL THEN '{name}'" for name in MOVIE_FIELDS
    )
    cards = listings.selectExpr("url", "posexplode(cards) AS (card_no, card)")
    return cards.selectExpr(
        "url", "card_no", "card.*", f"CASE {error_cases} END AS error"
    )


def find_reachable_listings(listings: DataFrame) -> DataFrame:
    """Return each listing reachable from a start page via next links, once. ``listings`` is scanned multiple times."""
    start_nodes = listings.filter("is_start").selectExpr("'' AS origin", "url AS node")
    reachable = traverse_chains(
        start_nodes, listings.selectExpr("url AS node", "next_url AS successor")
    )
    return listings.join(reachable.selectExpr("node AS url"), "url", "left_semi")


def find_unvisited_listings(
    web_pages: DataFrame, visited: DataFrame | None
) -> DataFrame:
    """Materialize and return the reachable listings that are not in ``visited``, with their cards.

    The initial crawl parses links and cards in one pass. An incremental crawl parses all links first, since
    paths to new pages go through visited ones, and then parses cards for the unvisited pages only.
    """
    if visited is None:
        return materialize(
            find_reachable_listings(
                materialize(parse_listing_pages(web_pages), "listings")
            ),
            "unvisited",
        )
    columns = {
        "next_url": resolve_url("url", "content"),
        "current_at": F.col("fetched_at"),
    }
    links = materialize(
        parse_latest_pages(web_pages, NEXT_LINK_EXTRACTOR, IS_MOVIE_LIST, **columns),
        "next-links",
    )
    unvisited_urls = materialize(
        find_reachable_listings(links).join(visited, "url", "left_anti"),
        "unvisited-urls",
    )
    recent_pages = web_pages.filter(
        F.col("fetched_at") >= unvisited_urls.agg(F.min("current_at")).scalar()
    )
    return materialize(
        parse_listing_pages(recent_pages.join(unvisited_urls, "url", "left_semi")),
        "unvisited",
    )


def load_crawled_movies(
    spark: SparkSession, pages_path: str, root: str, database: str, collection: str
) -> int:
    """Follow next links from the start pages and append every valid movie card to a typed collection.

    Returns the number of movies inserted. Rejected cards and visited URLs are stored alongside the collection,
    and a visited page is never scraped again. Films themselves are not deduplicated.
    """
    target_path = collection_path(root, database, collection)

    def insert(movies: DataFrame) -> int:
        return append_new(
            movies.withColumn("loaded_at", utc_now()), target_path, _CARD_KEY
        )

    return _scrape_and_insert(spark, pages_path, target_path, insert)


def load_crawled_documents(
    spark: SparkSession,
    pages_path: str,
    store_path: str,
    database: str,
    collection: str,
) -> int:
    """Like ``load_crawled_movies``, but load into the document store so find and aggregate can query the movies.

    Each document's id is a hash of its URL and card number, and its ``doc_no`` is null.
    """

    def insert(movies: DataFrame) -> int:
        documents = movies.select(
            F.expr("bigint(NULL) AS doc_no"),
            F.lit(database).alias("db_name"),
            F.lit(collection).alias("coll_name"),
            F.expr("left(sha2(to_json(struct(url, card_no)), 256), 32) AS doc_id"),
            movie_to_json().alias("doc_json"),
        )
        return append_new(documents, store_path, ["db_name", "coll_name", "doc_id"])

    return _scrape_and_insert(
        spark,
        pages_path,
        collection_path(f"{store_path.rstrip('/')}.crawls", database, collection),
        insert,
    )


def _scrape_and_insert(
    spark: SparkSession,
    pages_path: str,
    state_prefix: str,
    insert: Callable[[DataFrame], int],
) -> int:
    visited_path = f"{state_prefix}.visited"
    visited = (
        spark.read.schema("url string").parquet(visited_path)
        if exists(spark, visited_path)
        else None
    )
    unvisited = find_unvisited_listings(WEB_PAGES.read(spark, pages_path), visited)
    records = extract_movie_records(unvisited)
    # Mark URLs as visited last. If a run fails before that, the retry skips the cards that were already written.
    n_rejected = append_new(
        records.filter("error IS NOT NULL"), f"{state_prefix}.rejected", _CARD_KEY
    )
    n_inserted = insert(records.filter("error IS NULL").drop("error"))
    append_parquet(unvisited.select("url"), visited_path)
    _log.info("Inserted %d movies; %d cards were rejected", n_inserted, n_rejected)
    return n_inserted
