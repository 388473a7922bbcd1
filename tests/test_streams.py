"""Streams match batch results regardless of arrival order, micro-batch boundaries, duplicates, restarts and replays."""

import random
import shutil
from functools import partial

import pytest

from gleanery.plans.quotes import DOCUMENT_FIELDS
from gleanery.plans.quotes.live_market import open_live_market
from gleanery.sources.job_log import read_job_log
from gleanery.sources.tables import LIVE_MARKET, MARKET_PAGES, QUOTE_TICKS, RUN_LOG
from gleanery.streaming import (
    alerts,
    bars,
    market_hours,
    market_pages,
    queries,
    runner,
    sessions,
    sql,
)
from tests.support.awkward import (
    EDGE_CASE_ROWS,
    make_timestamp,
    make_capture_row,
    make_market_html,
    quote,
    make_tick_row,
)
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.datasets import write_rows
from tests.support.plain import local
from tests.support.plain_quotes import (
    build_page_updates,
    read_valid_captures,
    apply_upserts,
)
from tests.support.settings import get_bytes_read


def expected_archived_quotes(data) -> list[tuple]:
    return [
        (
            page.capture_id,
            row_no,
            page.captured_at,
            local(page.captured_at).date(),
            *row[:-1],
        )
        for page in read_valid_captures(data)
        for row_no, row in enumerate(page.quotes)
    ]


@pytest.fixture
def deliver_badly(tmp_path, monkeypatch):
    """Run a job on edge-case rows shuffled into three files, injecting a failure after the second batch's writes."""

    def run_with_faults(module, table, run_job) -> str:
        pending_failures = [RuntimeError("stopped for the test")]

        def run_failing_stream(stream_df, handle_batch, *args, **kwargs):
            def handle_batch_with_failure(batch_df, batch_id):
                handle_batch(batch_df, batch_id)
                if batch_id == 1 and pending_failures:
                    raise pending_failures.pop()

            return runner.run_stream(
                stream_df, handle_batch_with_failure, *args, **kwargs
            )

        monkeypatch.setattr(module, "run_stream", run_failing_stream)
        rows = random.Random(5).sample(
            EDGE_CASE_ROWS[table], len(EDGE_CASE_ROWS[table])
        )
        input_dir = tmp_path / "inbox"
        job_dir = str(tmp_path / "job")
        write_rows(input_dir / "0.parquet", table, rows[0::3])
        write_rows(input_dir / "1.parquet", table, rows[1::3])
        with pytest.raises(Exception, match="stopped for the test"):
            run_job(str(input_dir), folder=job_dir, drain=True, files_per_batch=1)
        write_rows(input_dir / "2.parquet", table, rows[2::3] + rows[:9])
        run_job(str(input_dir), folder=job_dir, drain=True, files_per_batch=1)
        return job_dir

    return run_with_faults


def test_live_market_stream_matches_batch_result(spark, data):
    expected = apply_upserts(
        data, build_page_updates(read_valid_captures(data)), "quoted_at"
    )
    assert_rows_equal(queries.live_market_stream(spark, data.path), expected)


def test_archive_stream_matches_batch_result(spark, data):
    assert_rows_equal(
        queries.quote_archive_stream(spark, data.path), expected_archived_quotes(data)
    )


def test_live_market_is_fault_tolerant(spark, awkward, deliver_badly):
    seed_path = LIVE_MARKET.path_in(awkward.path)
    job_dir = deliver_badly(
        market_pages,
        MARKET_PAGES,
        partial(market_pages.poll_live_market, spark, seed_path=seed_path),
    )
    live_market_df = (
        open_live_market(spark, f"{job_dir}/collection")
        .read()
        .select(*DOCUMENT_FIELDS, "quoted_at")
    )
    assert_rows_equal(
        live_market_df,
        apply_upserts(
            awkward, build_page_updates(read_valid_captures(awkward)), "quoted_at"
        ),
    )
    assert_rows_equal(
        read_job_log(spark, f"{job_dir}/log").select("batch_id"), [(0,), (1,), (2,)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{job_dir}/rejected").select("capture_id"),
        zip([5, 6, 7, 8, 9, 10, 14]),
    )


def test_archive_is_fault_tolerant(spark, awkward, deliver_badly):
    job_dir = deliver_badly(
        market_pages, MARKET_PAGES, partial(market_pages.archive_quotes, spark)
    )
    assert_rows_equal(
        market_pages.open_quote_archive(spark, job_dir).read(),
        expected_archived_quotes(awkward),
    )


def test_market_hours_filter_is_fault_tolerant(spark, awkward, deliver_badly):
    job_dir = deliver_badly(
        market_hours, QUOTE_TICKS, partial(market_hours.pass_market_hours, spark)
    )
    assert_matches_sql(
        market_hours.read_filtered_ticks(spark, job_dir), awkward, sql.MARKET_HOUR_TICKS
    )


def test_hourly_bars_are_fault_tolerant(spark, awkward, deliver_badly):
    job_dir = deliver_badly(
        bars, QUOTE_TICKS, partial(bars.maintain_hourly_bars, spark)
    )
    assert_matches_sql(bars.read_hourly_bars(spark, job_dir), awkward, sql.HOURLY_BARS)
    published_df = spark.read.parquet(f"{job_dir}/bars").drop("batch_id")
    assert published_df.count() == published_df.distinct().count()


def test_alerts_are_fault_tolerant(spark, awkward, deliver_badly):
    documents_path = LIVE_MARKET.path_in(awkward.path)
    job_dir = deliver_badly(
        alerts,
        QUOTE_TICKS,
        partial(alerts.raise_price_alerts, spark, documents_path=documents_path),
    )
    assert_matches_sql(
        alerts.read_price_alerts(spark, job_dir), awkward, sql.PRICE_ALERTS
    )
    published_df = spark.read.parquet(f"{job_dir}/alerts").drop("revision")
    assert published_df.count() == published_df.distinct().count()


def test_sessions_are_fault_tolerant(spark, awkward, deliver_badly):
    job_dir = deliver_badly(
        sessions, RUN_LOG, partial(sessions.track_polling_sessions, spark)
    )
    assert_matches_sql(
        sessions.read_sessions(spark, job_dir), awkward, sql.POLLING_SESSIONS
    )


def copy_without_checkpoint(job_dir) -> str:
    return str(
        shutil.copytree(
            job_dir,
            job_dir.with_name("restarted"),
            ignore=shutil.ignore_patterns("checkpoint"),
        )
    )


def make_run_log_row(run_id: int, started_at) -> tuple:
    return run_id, "job", started_at.date(), started_at, "success", None


def test_checkpoint_reset_with_existing_log_does_not_skip_pages(spark, tmp_path):
    for capture_id, symbol in enumerate("AB"):
        page = make_capture_row(
            capture_id, make_timestamp(), make_market_html(quote(symbol))
        )
        write_rows(tmp_path / "inbox" / f"{symbol}.parquet", MARKET_PAGES, [page])
        job_dir = (
            copy_without_checkpoint(tmp_path / "job")
            if capture_id
            else str(tmp_path / "job")
        )
        market_pages.poll_live_market(
            spark, str(tmp_path / "inbox"), job_dir, drain=True
        )
    assert_rows_equal(
        open_live_market(spark, f"{job_dir}/collection").read().select("symbol"),
        zip("AB"),
    )
    assert_rows_equal(
        read_job_log(spark, f"{job_dir}/log").select("batch_id", "n_rows"),
        [(0, 1), (0, 2)],
    )


def test_checkpoint_reset_does_not_double_count_runs(spark, tmp_path):
    for run_id in range(2):
        write_rows(
            tmp_path / "inbox" / f"{run_id}.parquet",
            RUN_LOG,
            [make_run_log_row(run_id, make_timestamp(minutes=run_id))],
        )
        job_dir = (
            copy_without_checkpoint(tmp_path / "job")
            if run_id
            else str(tmp_path / "job")
        )
        sessions.track_polling_sessions(
            spark, str(tmp_path / "inbox"), job_dir, drain=True
        )
    assert_rows_equal(
        sessions.read_sessions(spark, job_dir),
        [("job", make_timestamp(), make_timestamp(minutes=1), 2, 0)],
    )


@pytest.mark.parametrize(
    "job, table, make_row",
    [
        (
            market_pages.archive_quotes,
            MARKET_PAGES,
            lambda n, time: make_capture_row(n, time, make_market_html(quote(f"S{n}"))),
        ),
        (
            market_hours.pass_market_hours,
            QUOTE_TICKS,
            lambda n, time: make_tick_row(n, time, f"S{n}", 1.0),
        ),
        (
            bars.maintain_hourly_bars,
            QUOTE_TICKS,
            lambda n, time: make_tick_row(n, time, f"S{n}", 1.0),
        ),
        (
            sessions.track_polling_sessions,
            RUN_LOG,
            lambda n, time: (n, f"job {n}", *make_run_log_row(n, time)[2:]),
        ),
    ],
    ids=["archive", "market hours", "bars", "sessions"],
)
def test_batch_io_does_not_scale_with_history_size(
    spark, tmp_path, job, table, make_row
):
    def measure_batch_io(row_ids: range, time) -> tuple[int, int]:
        def get_io_totals() -> tuple[int, int]:
            return get_bytes_read(spark), sum(
                file.stat().st_size for file in (tmp_path / "job").rglob("*.parquet")
            )

        write_rows(
            tmp_path / "inbox" / f"{row_ids[0]}.parquet",
            table,
            [make_row(n, time) for n in row_ids],
        )
        totals_before = get_io_totals()
        job(spark, str(tmp_path / "inbox"), str(tmp_path / "job"), drain=True)
        return tuple(
            after - before for after, before in zip(get_io_totals(), totals_before)
        )

    measure_batch_io(range(100_000, 100_001), make_timestamp(hours=3))
    baseline_bytes_read, baseline_bytes_written = measure_batch_io(
        range(100_001, 100_002), make_timestamp(hours=3)
    )
    measure_batch_io(range(20_000), make_timestamp())
    bytes_read, bytes_written = measure_batch_io(
        range(100_002, 100_003), make_timestamp(hours=3)
    )
    assert bytes_read < 2 * baseline_bytes_read
    assert bytes_written < 1.2 * baseline_bytes_written


def test_alert_revision_is_published_only_on_change(spark, awkward, tmp_path):
    ticks = [
        make_tick_row(2, make_timestamp(hours=1), "A", 10.0, 6.0),
        make_tick_row(3, make_timestamp(hours=2), "A", 9.0, 5.5),
        make_tick_row(1, make_timestamp(), "A", 8.0, 5.0),
    ]
    for tick in ticks:
        write_rows(tmp_path / "inbox" / f"{tick[0]}.parquet", QUOTE_TICKS, [tick])
        documents_path = LIVE_MARKET.path_in(awkward.path)
        alerts.raise_price_alerts(
            spark,
            str(tmp_path / "inbox"),
            documents_path,
            str(tmp_path / "job"),
            drain=True,
        )
    published_df = spark.read.parquet(str(tmp_path / "job" / "alerts"))
    assert_rows_equal(
        published_df.select("revision", "first_tick.ltp", "peak_change"),
        [(0, 10.0, 6.0), (1, 8.0, 6.0)],
    )


def test_polling_stream_keeps_running(spark, tmp_path):
    write_rows(
        tmp_path / "inbox" / "0.parquet",
        MARKET_PAGES,
        [make_capture_row(1, make_timestamp(), make_market_html(quote("A")))],
    )
    query = market_pages.poll_live_market(
        spark, str(tmp_path / "inbox"), str(tmp_path / "job")
    )
    try:
        while not query.recentProgress:
            assert not query.awaitTermination(1)
    finally:
        query.stop()
    assert_rows_equal(
        open_live_market(spark, str(tmp_path / "job" / "collection"))
        .read()
        .select("symbol"),
        [("A",)],
    )
