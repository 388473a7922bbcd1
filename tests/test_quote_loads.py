"""Tests for the jobs that load quotes from market pages and delivered CSV files."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from gleanery.plans.quotes import (
    history,
    live_market,
    monitoring,
    queries,
    staged_files,
)
from gleanery.plans.runs.log_lines import parse_log_lines
from gleanery.sources.catalog import temporary_table_name
from gleanery.sources.job_log import read_job_log
from gleanery.sources.tables import LIVE_MARKET, MARKET_PAGES, QUOTE_FILES
from tests.support import plain_quotes
from tests.support.awkward import (
    make_timestamp,
    make_capture_row,
    make_market_html,
    quote,
)
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.datasets import write_rows
from tests.support.plain import (
    is_missing,
    local,
    number,
    parse_html,
    normalize_whitespace,
    whole,
)
from tests.support.plain_quotes import (
    read_captures,
    build_page_updates,
    read_valid_captures,
    apply_upserts,
)


def round_to_float32(values) -> list[float]:
    return [float(np.float32(value)) for value in values]


def is_scheduled(timestamp) -> bool:
    local_time = local(timestamp)
    return (
        local_time.minute == 5
        and 11 <= local_time.hour <= 15
        and local_time.strftime("%w") in "01234"
    )


def test_extracted_quotes(spark, data):
    expected = [
        (page.capture_id, row_no, page.captured_at, *row)
        for page in read_captures(data)
        for row_no, row in enumerate(page.quotes)
    ]
    assert_rows_equal(queries.market_quotes_extract(spark, data.path), expected)


def test_capture_audit(spark, data):
    delivery_counts = Counter(page.capture_id for page in data.rows(MARKET_PAGES))
    expected = [
        (
            page.capture_id,
            delivery_counts[page.capture_id],
            local(page.captured_at),
            page.received_at - page.captured_at > timedelta(seconds=60),
            page.outcome,
            len(page.quotes),
            sum(row[-1] is not None for row in page.quotes),
        )
        for page in read_captures(data)
    ]
    assert_rows_equal(queries.market_run_audit(spark, data.path), expected)


def test_schedule_coverage(spark, data):
    pages, outcomes_by_slot = read_captures(data), {}
    if pages:
        start = pages[0].captured_at.replace(second=0, microsecond=0)
        n_minutes = (pages[-1].captured_at - start) // timedelta(minutes=1) + 1
        outcomes_by_slot = {
            slot: []
            for n in range(n_minutes)
            if is_scheduled(slot := start + timedelta(minutes=n))
        }
    for page in pages:
        outcomes_by_slot.get(
            page.captured_at.replace(second=0, microsecond=0), []
        ).append(page.outcome)
    expected = [
        (
            slot,
            len(outcomes),
            outcomes.count("ok"),
            "loaded" if "ok" in outcomes else "failed" if outcomes else "missed",
        )
        for slot, outcomes in outcomes_by_slot.items()
    ]
    assert_rows_equal(queries.market_schedule_coverage(spark, data.path), expected)


def test_table_layouts(spark, data):
    times_by_layout = {}
    for page in read_captures(data):
        for table in (
            parse_html(page.html).all("table") if page.outcome != "fetch_failed" else []
        ):
            thead = table.first("thead")
            headers = (
                tuple(normalize_whitespace(cell.text) for cell in thead.all("th"))
                if thead
                else ()
            )
            layout = page.url.split("/")[2], table.attributes.get("class"), headers
            times_by_layout.setdefault(layout, {})[page.capture_id] = page.captured_at
    expected = [
        (*layout, len(times), min(times.values()), max(times.values()))
        for layout, times in times_by_layout.items()
    ]
    assert_rows_equal(queries.market_table_layouts(spark, data.path), expected)


def test_refresh_equals_sequential_upserts(spark, data):
    expected = apply_upserts(
        data, build_page_updates(read_valid_captures(data)), "action", "quoted_at"
    )
    assert_rows_equal(queries.live_market_refresh(spark, data.path), expected)


def test_scheduled_refresh_loads_only_scheduled_captures(spark, data):
    updates = build_page_updates(
        [page for page in read_valid_captures(data) if is_scheduled(page.captured_at)]
    )
    assert_rows_equal(
        queries.scheduled_market_refresh(spark, data.path),
        apply_upserts(data, updates, "action", "quoted_at"),
    )


def test_history_stores_all_valid_quotes_as_floats(spark, data):
    expected = [
        (row[0], *round_to_float32(row[1:7]))
        for page in read_valid_captures(data)
        for row in page.quotes
    ]
    assert_rows_equal(queries.quote_history_load(spark, data.path), expected)


def test_files_are_upserted_field_by_field(spark, data):
    updates = [
        update
        for file in plain_quotes.read_quote_files(data)
        for update in plain_quotes.build_file_updates(file)
    ]
    assert_rows_equal(
        queries.staged_quotes_upsert(spark, data.path),
        apply_upserts(data, updates, "action"),
    )


def test_append_skips_files_with_any_invalid_record(spark, data):
    expected = [
        (file.file_id, record_no, record[0], *round_to_float32(map(number, record[1:])))
        for file in plain_quotes.read_quote_files(data)
        if all(
            len(record) == 7 and None not in map(number, record[1:])
            for record in file.records
        )
        for record_no, record in enumerate(file.records)
    ]
    assert_rows_equal(queries.staged_quotes_append(spark, data.path), expected)


def test_inferred_column_types(spark, data):
    expected = []
    for file in plain_quotes.read_quote_files(data):
        for column_no, name in enumerate(file.header):
            cells = [
                record[column_no] if column_no < len(record) else None
                for record in file.records
            ]
            type_matches = {
                "empty": not cells,
                "long": None not in map(whole, cells),
                "double": all(
                    is_missing(cell) or number(cell) is not None for cell in cells
                ),
                "string": True,
            }
            inferred_type = next(filter(type_matches.get, type_matches))
            expected.append(
                (
                    file.file_id,
                    column_no,
                    name,
                    inferred_type,
                    len(cells),
                    sum(map(is_missing, cells)),
                )
            )
    assert_rows_equal(queries.csv_type_inference(spark, data.path), expected)


def test_late_arriving_pages_do_not_overwrite_newer_quotes(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("collection", "log", "rejected")]
    newer = [
        make_capture_row(2, make_timestamp(hours=1), make_market_html(quote("A", "2"))),
        make_capture_row(3, make_timestamp(), None),
    ]
    older = [
        make_capture_row(
            1, make_timestamp(), make_market_html(quote("A", "1"), quote("B", "1"))
        ),
        make_capture_row(3, make_timestamp(), None),
    ]
    for name, pages in [("newer", newer), ("older", older)]:
        live_market.refresh_live_market(
            spark, write_rows(tmp_path / name, MARKET_PAGES, pages), *paths
        )

    live_market_df = live_market.open_live_market(spark, paths[0]).read()
    assert_rows_equal(
        live_market_df.select("symbol", "ltp", "action"),
        [("A", 2.0, "kept"), ("B", 1.0, "inserted")],
    )
    assert_rows_equal(read_job_log(spark, paths[1]).select("n_rows"), [(1,), (2,)])
    assert_rows_equal(
        spark.read.parquet(paths[2]).select("capture_id", "reason"),
        [(3, "fetch_failed")],
    )


def test_refresh_filters_pages_by_received_date(spark, tmp_path):
    pages = [
        make_capture_row(
            day, make_timestamp(days=day), make_market_html(quote(f"S{day}"))
        )
        for day in range(3)
    ]
    paths = [
        write_rows(tmp_path / "pages", MARKET_PAGES, pages),
        *(f"{tmp_path}/{name}" for name in ("live", "log", "bad")),
    ]
    assert (
        live_market.refresh_live_market(
            spark, *paths, received_from=make_timestamp(days=1).date()
        )
        == 2
    )


def test_load_task_needs_only_staged_files_and_logs_only_on_success(
    spark, awkward, tmp_path
):
    paths = [
        str(tmp_path / name) for name in ("staged", "collection", "log", "rejected")
    ]
    live_market.refresh_on_schedule(
        spark, MARKET_PAGES.path_in(awkward.path), *paths, task="scrape"
    )
    assert read_job_log(spark, paths[2]).isEmpty()
    live_market.refresh_on_schedule(
        spark, str(tmp_path / "no-pages"), *paths, task="load"
    )
    loaded_rows = collect_sorted_rows(
        live_market.open_live_market(spark, paths[1]).read()
    )
    assert loaded_rows

    # Stage a synthetic malformed file to make the next load fail.
    (tmp_path / "staged" / "damaged.csv").write_text("header\nA,not a number\n")
    with pytest.raises(Exception, match="damaged.csv"):
        live_market.refresh_on_schedule(
            spark, str(tmp_path / "no-pages"), *paths, task="load"
        )
    assert (
        collect_sorted_rows(live_market.open_live_market(spark, paths[1]).read())
        == loaded_rows
    )

    log_df = read_job_log(spark, paths[2]).selectExpr(
        "1 AS run_id", "job AS dag_id", "ran_at AS started_at", "log_line"
    )
    assert_rows_equal(
        parse_log_lines(log_df).select("is_valid", "has_offset", "took_micros"),
        [(True, True, 0)],
    )


def test_staging_path_cannot_overwrite_source_pages(spark, tmp_path):
    with pytest.raises(ValueError, match="must lie outside"):
        history.load_quote_history(
            spark,
            f"{tmp_path}/pages",
            f"{tmp_path}/pages/",
            "history",
            f"{tmp_path}/rejected",
        )


def test_history_appends_each_load_and_is_unchanged_by_failed_insert(
    spark, awkward, tmp_path
):
    staging_path = str(tmp_path / "staged")
    rejects_path = str(tmp_path / "rejected")
    with temporary_table_name(spark, "history") as table:
        for _ in range(2):
            n_rows = history.load_quote_history(
                spark,
                MARKET_PAGES.path_in(awkward.path),
                staging_path,
                table,
                rejects_path,
            )
        (tmp_path / "staged" / "junk.csv").write_text(
            "a,b,c,d,e,f,g\nA,junk,1,1,1,1,1\n"
        )
        with pytest.raises(Exception, match="cannot hold junk"):
            history.insert_staged_quotes(spark, staging_path, table)
        assert spark.table(table).count() == 2 * n_rows > 0


def test_file_upsert_is_idempotent_and_records_rejection_reasons(
    spark, awkward, tmp_path
):
    paths = [str(tmp_path / name) for name in ("collection", "log", "rejected")]
    snapshots = []
    for _ in range(2):
        staged_files.upsert_staged_files(
            spark,
            QUOTE_FILES.path_in(awkward.path),
            *paths,
            seed_path=LIVE_MARKET.path_in(awkward.path),
        )
        snapshots.append(
            collect_sorted_rows(
                live_market.open_live_market(spark, paths[0]).read().drop("action")
            )
        )
    assert snapshots[0] == snapshots[1]
    expected_counts = [
        ("bad_number", 4),
        ("no_symbol_column", 3),
        ("ragged_record", 2),
        ("repeated_column", 1),
    ]
    assert_rows_equal(
        spark.read.parquet(paths[2]).groupBy("reason").count(), expected_counts
    )


def test_append_preserves_existing_data_when_table_is_missing_from_catalog(
    spark, awkward, tmp_path
):
    with temporary_table_name(spark, "staged") as table:
        for _ in range(2):
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            n_rows = staged_files.append_staged_files(
                spark, QUOTE_FILES.path_in(awkward.path), table, str(tmp_path)
            )
        assert spark.table(table).count() == 2 * n_rows > 0
    wrong_count_ids = [1, 5, 6, 11, 12, 13, 14]
    bad_number_ids = [8, 10]
    expected = [(n, "wrong_field_count") for n in wrong_count_ids] + [
        (n, "bad_number") for n in bad_number_ids
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select("file_id", "reason"), expected
    )


def test_out_of_order_updates_keep_latest_value_per_field(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("collection", "log", "rejected")]

    def ingest_file(day: int, csv_text: str) -> None:
        files_path = write_rows(
            tmp_path / f"file-{day}",
            QUOTE_FILES,
            [(day, make_timestamp(days=day), csv_text)],
        )
        staged_files.upsert_staged_files(spark, files_path, *paths)

    def ingest_page(day: int) -> None:
        page = make_capture_row(
            day,
            make_timestamp(days=day),
            make_market_html(quote("A", str(day), str(day))),
        )
        live_market.refresh_live_market(
            spark, write_rows(tmp_path / f"page-{day}", MARKET_PAGES, [page]), *paths
        )

    def read_quote_values() -> list[tuple]:
        return collect_sorted_rows(
            live_market.open_live_market(spark, paths[0])
            .read()
            .select("ltp", "quantity", "low_price")
        )

    ingest_page(2)
    ingest_file(1, "Symbol,Low\nA,1")
    ingest_file(5, "Symbol,LTP\nA,5")
    ingest_file(3, "Symbol,LTP,Quantity\nA,3,3")
    assert read_quote_values() == [(5, 3, 9)]
    ingest_page(4)
    assert read_quote_values() == [(5, 4, 9)]


def test_audit_rerun_appends_only_new_captures(spark, tmp_path):
    added_counts = []
    for capture_id in (1, 2, 2):
        write_rows(
            tmp_path / "pages" / f"{capture_id}.parquet",
            MARKET_PAGES,
            [make_capture_row(capture_id, make_timestamp(), None)],
        )
        added_counts.append(
            monitoring.audit_market_runs(
                spark, str(tmp_path / "pages"), str(tmp_path / "audit")
            )
        )
    assert added_counts == [1, 1, 0]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "audit")).select("capture_id"), [(1,), (2,)]
    )
