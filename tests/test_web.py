"""Tests for HTML element extraction, link analysis and pagination over stored pages."""

from collections import Counter

from gleanery.plans.web import queries
from gleanery.plans.web.elements import extract_table_rows
from gleanery.sources.tables import MARKET_PAGES, PAGES, WEB_PAGES
from tests.support.compare import assert_rows_equal
from tests.support.plain import parse_html, normalize_whitespace
from tests.support.plain_web import (
    follow_pagination,
    read_latest_pages,
    get_next_url,
    resolve_link,
)


def find_links(page) -> list:
    return [link for link in page.root.all("a") if "href" in link.attributes]


def get_linked_urls(page) -> set[str]:
    return {resolve_link(page, link).partition("#")[0] for link in find_links(page)}


def test_table_rows(spark, data):
    expected = []
    for capture_id, html in {
        page.capture_id: page.html or "" for page in data.rows(MARKET_PAGES)
    }.items():
        for table_no, table in enumerate(parse_html(html).all("table")):
            rows = [row for row in table.all("tr") if row.nearest("tbody")]
            for row_no, row in enumerate(rows):
                cells = [cell.text for cell in row.all("td")]
                expected.append(
                    (capture_id, table_no, table.attributes.get("class"), row_no, cells)
                )
    assert_rows_equal(queries.html_table_rows(spark, data.path), expected)


def test_nested_table_rows_are_assigned_to_inner_table(spark):
    inner_table = "<table class=inner><tr><td>loose</td></tr><tbody><tr><td>b</td></tr></tbody></table>"
    html = f"<table></table><table><tbody><tr><td>a{inner_table}</td><td></td></tr></tbody><tbody><tr><th>h</table>"
    pages_df = spark.createDataFrame([(1, html)], "page_id int, html string")
    expected = [
        (1, 1, None, 0, ["alooseb", ""]),
        (1, 1, None, 1, []),
        (1, 2, "inner", 0, ["b"]),
    ]
    assert_rows_equal(extract_table_rows(pages_df, "page_id"), expected)


def test_text_extraction_by_selector(spark, data):
    selectors = {
        "title": {"tag": "title"},
        "h1": {"tag": "h1"},
        "footer": {"tag": "footer"},
        "ad": {"exact": "ad"},
    }
    expected = [
        (page.page_id, name, pos, normalize_whitespace(element.text))
        for page in data.rows(PAGES)
        for name, selector in selectors.items()
        for pos, element in enumerate(parse_html(page.html or "").all(**selector))
    ]
    assert_rows_equal(queries.html_select_text(spark, data.path), expected)


def test_page_links(spark, data):
    expected = [
        (
            url,
            pos,
            link.attributes["href"],
            resolve_link(page, link),
            normalize_whitespace(link.text),
        )
        for url, page in read_latest_pages(data).items()
        for pos, link in enumerate(find_links(page))
    ]
    assert_rows_equal(queries.page_links(spark, data.path), expected)


def test_crawl_frontier(spark, data):
    pages = read_latest_pages(data)
    attempt_counts = Counter(row.url for row in data.rows(WEB_PAGES))
    referrers = {}
    for page in pages.values():
        for url in get_linked_urls(page):
            if url.startswith(("http://", "https://")) and url not in pages:
                referrers.setdefault(url, []).append(page.url)
    expected = [
        (url, len(source_urls), min(source_urls), attempt_counts[url])
        for url, source_urls in referrers.items()
    ]
    assert_rows_equal(queries.crawl_frontier(spark, data.path), expected)


def test_pagination_chains(spark, data):
    pages = read_latest_pages(data, "movie_list")
    expected = []
    for start_url in (url for url, page in pages.items() if page.is_start):
        rows = [
            [start_url, page_no, page.url, get_next_url(page), None]
            for page_no, page in enumerate(follow_pagination(pages, start_url), 1)
        ]
        last_next_url = rows[-1][3]
        rows[-1][4] = (
            "no_next"
            if last_next_url is None
            else "cycle" if last_next_url in pages else "not_captured"
        )
        expected += rows
    assert_rows_equal(queries.crawl_next_links(spark, data.path), expected)


def test_link_depths(spark, data):
    pages = read_latest_pages(data)
    frontier = {url: (0, url) for url, page in pages.items() if page.is_start}
    visited = dict(frontier)
    while frontier:
        candidates = [
            (target_url, (depth + 1, start_url))
            for url, (depth, start_url) in frontier.items()
            for target_url in get_linked_urls(pages[url])
        ]
        frontier = {
            url: label
            for url, label in sorted(candidates, reverse=True)
            if url in pages and url not in visited
        }
        visited |= frontier
    expected = [
        (url, page.page_kind, *visited.get(url, (None, None)))
        for url, page in pages.items()
    ]
    assert_rows_equal(queries.crawl_link_depth(spark, data.path), expected)
