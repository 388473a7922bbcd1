"""HTTP requests as a DataFrame source. Every evaluation sends the requests, so write the result exactly once."""

import logging
import time
import urllib.error
import urllib.request
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import batched, chain
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_log = logging.getLogger(__name__)

RESPONSE_SCHEMA = "url string, http_status int, html string, error string, agent_no int, fetched_at timestamp_ntz"

# Requests a URL with the given headers and returns (status, body), or raises on failure.
Transport = Callable[[str, Mapping[str, str]], tuple[int, str | None]]

_ROWS_PER_BATCH = 64


def http_transport(
    url: str, headers: Mapping[str, str], timeout: float = 30.0
) -> tuple[int, str | None]:
    """Send a GET request. Schemes other than HTTP(S) are rejected because URLs come from untrusted pages."""
    if not url.startswith(("http://", "https://")):
        raise ValueError(f"not a web url: {url}")
    try:
        with urllib.request.urlopen(
            urllib.request.Request(url, headers=dict(headers)), timeout=timeout
        ) as response:
            return response.status, response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )
    except urllib.error.HTTPError as exc:
        return exc.code, None


@dataclass(frozen=True)
class Client:
    """HTTP client that runs ``concurrency`` requests at a time per task, sleeping ``pause_seconds`` before each."""

    user_agents: Sequence[str]
    transport: Transport = http_transport
    concurrency: int = 4
    pause_seconds: float = 0.0

    def __post_init__(self) -> None:
        if not self.user_agents:
            raise ValueError("a client needs at least one User-Agent header")

    def get(self, url: str) -> dict:
        """Fetch one URL. Failures are recorded in the response instead of raised, so other URLs are unaffected."""
        time.sleep(self.pause_seconds)
        agent_index = zlib.crc32(url.encode()) % len(self.user_agents)
        response = {
            "url": url,
            "agent_no": agent_index + 1,
            "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None),
        }
        try:
            status, body = self.transport(
                url, {"User-Agent": self.user_agents[agent_index]}
            )
        except Exception as exc:
            _log.debug("No answer from %s: %r", url, exc)
            return response | {"error": "connection"}
        return (
            response
            | {"http_status": status}
            | ({"error": "http"} if status >= 400 else {"html": body})
        )

    def get_page(self, url: str) -> dict:
        """Fetch a link target like ``get``, stripping the fragment from the request but keeping it in ``url``."""
        return self.get(url.partition("#")[0]) | {"url": url}

    def get_all(self, urls: DataFrame, as_links: bool = False) -> DataFrame:
        """Return the response for each ``url``, using ``get_page`` if ``as_links`` is set and ``get`` otherwise."""
        fetch_fn = self.get_page if as_links else self.get
        return run_requests(
            urls.select("url"),
            lambda url: map(fetch_fn, [url]),
            RESPONSE_SCHEMA,
            self.concurrency,
        )


def run_requests(
    requests_df: DataFrame,
    fetch_fn: Callable[..., Iterator[dict]],
    schema: str,
    concurrency: int,
) -> DataFrame:
    """Call ``fetch_fn`` with the column values of each input row and return the rows it lazily yields.

    The input is hash-partitioned on its first column, so a large site is spread across all tasks. Responses
    are emitted in small batches as they arrive, which limits each task's memory use.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_arrow(responses: Sequence[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(responses, arrow_schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work_items = (
            fetch_fn(*row.values()) for batch in batches for row in batch.to_pylist()
        )
        return map(
            to_arrow,
            batched(_run_concurrently(work_items, concurrency), _ROWS_PER_BATCH),
        )

    # URL rows are small but slow to process, so partitions must not be sized by bytes. Partitioning on the
    # column instead of its hash would let Spark reuse an earlier shuffle and coalesce the partitions again.
    n_partitions = requests_df.sparkSession.sparkContext.defaultParallelism
    return requests_df.repartition(
        n_partitions, F.xxhash64(requests_df.columns[0])
    ).mapInArrow(fetch_partition, schema)


def _run_concurrently(
    work_items: Iterator[Iterator[dict]], concurrency: int
) -> Iterator[dict]:
    """Yield the responses of all work items, using ``concurrency`` workers that each pull the next item when idle.

    Waking a thread costs far more than recording a response, so each worker returns its responses in chunks.
    """
    lock = Lock()
    chunk_size = max(_ROWS_PER_BATCH // concurrency, 1)

    def get_next_item() -> Iterator[dict] | None:
        with lock:
            return next(work_items, None)

    workers = [
        batched(chain.from_iterable(iter(get_next_item, None)), chunk_size)
        for _ in range(concurrency)
    ]
    with ThreadPoolExecutor(concurrency) as pool:
        future_to_worker = {
            pool.submit(next, worker, None): worker for worker in workers
        }
        while future_to_worker:
            for future in wait(future_to_worker, return_when=FIRST_COMPLETED).done:
                worker = future_to_worker.pop(future)
                if responses := future.result():
                    yield from responses
                    future_to_worker[pool.submit(next, worker, None)] = worker
