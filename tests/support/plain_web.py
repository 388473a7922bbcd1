"""Plain-Python reference implementation for reading crawled pages and following links."""

from urllib.parse import urljoin

from gleanery.sources.tables import WEB_PAGES
from tests.support.datasets import Dataset
from tests.support.plain import Element, parse_html


def read_latest_pages(dataset: Dataset, kind: str | None = None) -> dict:
    """Return the latest successful fetch of each URL, with its parsed HTML in ``root``."""
    fetches = sorted(
        dataset.rows(WEB_PAGES), key=lambda page: (page.fetched_at, page.page_id)
    )
    pages = {
        page.url: page
        for page in fetches
        if page.html is not None and (page.http_status or 999) < 400
    }
    for page in pages.values():
        page.root = parse_html(page.html)
    return {url: page for url, page in pages.items() if kind in (None, page.page_kind)}


def resolve_link(page, link: Element | None) -> str | None:
    return (
        urljoin(page.url, link.attributes["href"])
        if link and "href" in link.attributes
        else None
    )


def get_next_url(page) -> str | None:
    return resolve_link(page, page.root.first("a", exact="lister-page-next next-page"))


def follow_pagination(pages: dict, url: str) -> list:
    """Return the pages visited by following next-page links from ``url``, stopping at a missing page or a cycle."""
    visited = {}
    while url in pages and url not in visited:
        visited[url] = pages[url]
        url = get_next_url(pages[url])
    return list(visited.values())
