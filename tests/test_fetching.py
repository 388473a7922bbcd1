"""Test fetching and crawling with a fake transport that serves synthetic pages and records requests."""

import io
import urllib.error
import urllib.request
import urllib.response
import uuid
from concurrent.futures import ThreadPoolExecutor
from email import message_from_string
from threading import Barrier, Event

import pytest

from gleanery.plans.companies.crawl import crawl_directory
from gleanery.plans.companies.directory import export_directory
from gleanery.plans.movies.crawl import load_crawled_movies
from gleanery.plans.quotes.live_market import refresh_live_market
from gleanery.plans.web.fetching import (
    capture_market_pages,
    crawl_movie_lists,
    crawl_sites,
    fetch_frontier,
    fetch_pages,
)
from gleanery.plans.web.links import store_frontier
from gleanery.sources import http
from gleanery.sources.http import Client, http_transport
from tests.support.awkward import (
    make_movie_card_html,
    make_company_html,
    make_company_link_html,
    make_market_html,
    make_next_link_html,
    quote,
)
from tests.support.compare import assert_rows_equal
from tests.support.settings import settings

BASE_URL = "https://site.example"


class RecordedSite:
    def __init__(self, folder, pages: dict[str, str]):
        self._folder = folder
        folder.mkdir()

        def transport(url, headers):
            (folder / uuid.uuid4().hex).write_text(f"{url} {headers['User-Agent']}")
            if url.endswith("down"):
                raise TimeoutError(url)
            return (200, pages[url]) if url in pages else (404, "Not found")

        self.client = Client(["first", "second", "third"], transport)

    def requests(self) -> list[tuple[str, str]]:
        return sorted(
            tuple(file.read_text().split()) for file in self._folder.iterdir()
        )


def make_urls_df(spark, *urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_each_url_is_requested_once_across_reads_and_runs(spark, tmp_path):
    site = RecordedSite(tmp_path / "requests", {"a": "A", "b": "B"})
    store_path = str(tmp_path / "store")
    fetch_pages(
        make_urls_df(spark, "a", "a", "down", None), store_path, site.client
    ).collect()
    responses_df = fetch_pages(
        make_urls_df(spark, "a", "b", "down", "gone"),
        store_path,
        site.client,
        urls_per_commit=1,
    )

    expected = [
        ("a", 200, "A", None),
        ("b", 200, "B", None),
        ("down", None, None, "connection"),
    ]
    assert_rows_equal(
        responses_df.drop("agent_no", "fetched_at"),
        [*expected, ("gone", 404, None, "http")],
    )
    user_agents = site.client.user_agents
    assert site.requests() == sorted(
        (row.url, user_agents[row.agent_no - 1]) for row in responses_df.collect()
    )


@pytest.mark.parametrize("concurrency", [1, 3, 100])
def test_fetch_handles_null_empty_duplicate_and_failing_urls_across_batches(
    spark, tmp_path, concurrency
):
    def transport(url, headers):
        if url.endswith("7"):
            raise TimeoutError(url)
        return 200, f"<p>{url}"

    distinct_urls = ["", " ", "é#top", *map(str, range(2000))]
    client = Client(["first"], transport, concurrency)
    store_path = str(tmp_path / "store")
    assert fetch_pages(make_urls_df(spark, None), store_path, client).isEmpty()
    with settings(spark, {"execution.arrow.maxRecordsPerBatch": 50}):
        responses_df = fetch_pages(
            make_urls_df(spark, None, *distinct_urls, *distinct_urls[:9]),
            store_path,
            client,
        )
    expected = [
        (url, None, "connection") if url.endswith("7") else (url, f"<p>{url}", None)
        for url in distinct_urls
    ]
    assert_rows_equal(responses_df.select("url", "html", "error"), expected)


@pytest.mark.parametrize("concurrency", [1, 4])
def test_thread_pool_batches_responses_and_applies_backpressure(
    monkeypatch, concurrency
):
    submit_calls = []
    sent = []
    original_submit = ThreadPoolExecutor.submit
    monkeypatch.setattr(
        ThreadPoolExecutor,
        "submit",
        lambda *args: submit_calls.append(1) or original_submit(*args),
    )

    def fetch_task(task_id):
        for page in range(task_id % 3):
            sent.append((task_id, page))
            yield {"page": (task_id, page)}

    received = []
    for response in http._run_concurrently(map(fetch_task, range(3000)), concurrency):
        received.append(response["page"])
        assert len(sent) - len(received) < 64
    assert sorted(received) == [
        (task_id, page) for task_id in range(3000) for page in range(task_id % 3)
    ]
    assert len(submit_calls) < len(received) / 10


def test_requests_run_concurrently_and_slow_request_does_not_block_others():
    start_barrier = Barrier(4)
    last_task_done = Event()

    def fetch_task(task_id):
        if task_id < 4:
            start_barrier.wait(timeout=60)
        if task_id == 0:
            assert last_task_done.wait(timeout=60)
        if task_id == 499:
            last_task_done.set()
        yield {"number": task_id}

    assert len(list(http._run_concurrently(map(fetch_task, range(500)), 4))) == 500


def test_non_transport_error_propagates():
    with pytest.raises(KeyError):
        list(
            http._run_concurrently((map({}.pop, [task_id]) for task_id in range(9)), 4)
        )


def test_crawl_requests_each_page_once_when_chains_cycle_merge_and_resume(
    spark, tmp_path
):
    pages = {
        f"{BASE_URL}/a?p={n}": make_next_link_html(f"?p={n + 1}")
        for n in range(980, 1020)
    }
    pages[f"{BASE_URL}/a?p=1020"] = make_next_link_html("?p=990")
    pages[f"{BASE_URL}/b"] = make_next_link_html("/a?p=985")
    pages[f"{BASE_URL}/c"] = make_next_link_html("/down")
    pages[f"{BASE_URL}/d"] = make_next_link_html("http://[broken")
    site = RecordedSite(tmp_path / "requests", pages)
    store_path = str(tmp_path / "store")

    assert (
        crawl_sites(
            make_urls_df(spark, f"{BASE_URL}/b", f"{BASE_URL}/a?p=1010"),
            store_path,
            site.client,
        ).count()
        == 37
    )
    stored_df = crawl_sites(
        make_urls_df(
            spark, *(f"{BASE_URL}/{path}" for path in ["a?p=980", "b", "c", "d"])
        ),
        store_path,
        site.client,
    )
    assert [url for url, _ in site.requests()] == sorted([*pages, f"{BASE_URL}/down"])
    assert_rows_equal(
        stored_df.filter("error IS NULL").select("url", "html"), pages.items()
    )


def test_resumed_crawl_retries_each_failed_url_once(spark, tmp_path):
    pages = {
        f"{BASE_URL}/1": make_next_link_html("2"),
        f"{BASE_URL}/3": make_next_link_html("down"),
        f"{BASE_URL}/x": make_next_link_html("down"),
    }
    site = RecordedSite(tmp_path / "requests", pages)
    store_path = str(tmp_path / "store")
    crawl_sites(
        make_urls_df(spark, f"{BASE_URL}/1", f"{BASE_URL}/x"), store_path, site.client
    )
    pages[f"{BASE_URL}/2"] = make_next_link_html("3")
    stored_df = crawl_sites(make_urls_df(spark), store_path, site.client)
    assert [url.removeprefix(f"{BASE_URL}/") for url, _ in site.requests()] == [
        "1",
        "2",
        "2",
        "3",
        "down",
        "down",
        "x",
    ]
    assert_rows_equal(
        stored_df.filter("error IS NULL").select("url", "html"), pages.items()
    )


def test_crawl_directory_and_fetch_frontier(spark, tmp_path):
    pages = {
        f"{BASE_URL}/f1": make_company_link_html("A", "/a#about")
        + make_company_link_html("B", "/b"),
        f"{BASE_URL}/a": make_company_html("A", "a.example"),
    }
    site = RecordedSite(tmp_path / "requests", pages)
    paths = [str(tmp_path / name) for name in ("pages", "companies", "rejected")]
    for _ in range(2):
        export = crawl_directory(
            spark,
            [f"{BASE_URL}/f0", f"{BASE_URL}/f1"],
            *paths,
            site.client,
            first_facet=1,
        )
    assert [url.removeprefix(f"{BASE_URL}/") for url, _ in site.requests()] == [
        "a",
        "b",
        "b",
        "f1",
    ]
    assert_rows_equal(
        export.rows.select("company_name", "domain_name"),
        [("A", "a.example"), ("B", None)],
    )

    pages[f"{BASE_URL}/b"] = make_company_html("B", "b.example")
    n_unvisited = store_frontier(spark, paths[0], f"{tmp_path}/frontier")
    assert (
        fetch_frontier(spark, f"{tmp_path}/frontier", paths[0], site.client)
        == n_unvisited
    )
    assert export_directory(spark, *paths, first_facet=1).n_companies == 2
    assert_rows_equal(
        spark.read.csv(paths[1], header=True), [("A", "a.example"), ("B", "b.example")]
    )


def test_short_chains_are_distributed_across_tasks(spark, tmp_path):
    seed_urls = [f"{BASE_URL}/list-{n}?p=1" for n in range(40)]
    site = RecordedSite(tmp_path / "requests", dict.fromkeys(seed_urls, ""))
    stored_df = crawl_sites(
        make_urls_df(spark, *seed_urls), str(tmp_path / "store"), site.client
    )
    assert stored_df.select("_metadata.file_name").distinct().count() >= min(
        spark.sparkContext.defaultParallelism, 4
    )


def test_scraping_jobs_read_fetched_pages(spark, tmp_path):
    pages = {
        f"{BASE_URL}/1": make_movie_card_html() + make_next_link_html("2"),
        f"{BASE_URL}/2": make_movie_card_html(),
        f"{BASE_URL}/market": make_market_html(quote("A")),
    }
    client = RecordedSite(tmp_path / "requests", pages).client
    assert crawl_movie_lists(spark, [f"{BASE_URL}/1"], f"{tmp_path}/lists", client) == 2
    assert (
        load_crawled_movies(spark, f"{tmp_path}/lists", str(tmp_path), "db", "movies")
        == 2
    )
    assert (
        capture_market_pages(
            spark,
            [f"{BASE_URL}/market", f"{BASE_URL}/down"],
            f"{tmp_path}/market",
            client,
        )
        == 2
    )
    assert (
        refresh_live_market(
            spark,
            *(f"{tmp_path}/{name}" for name in ("market", "live", "log", "rejected")),
        )
        == 1
    )


def test_http_transport_decodes_body_and_returns_error_status(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.full_url.endswith("busy"):
            raise urllib.error.HTTPError(request.full_url, 429, "busy", None, None)
        body = io.BytesIO(f"é {request.get_header('User-agent')}".encode("latin-1"))
        headers = message_from_string("Content-Type: text/html; charset=latin-1")
        return urllib.response.addinfourl(body, headers, request.full_url, 200)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_transport(BASE_URL, {"User-Agent": "first"}) == (200, "é first")
    assert http_transport(f"{BASE_URL}/busy", {}) == (429, None)


def test_http_transport_rejects_file_urls():
    with pytest.raises(ValueError, match="not a web url"):
        http_transport(f"file://{__file__}", {})
