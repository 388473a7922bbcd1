"""Test the jobs that collect, clean and merge price history."""

from datetime import date

import pytest

from gleanery.plans.prices import jobs, queries, series, sql
from gleanery.sources.tables import HISTORY_PAGES, PRICE_ROWS
from tests.support.awkward import make_timestamp, make_history_html, make_price_fields
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.datasets import write_rows
from tests.support.plain import parse_date, is_missing, number, parse_html

FEATURE_INDICES = (3, 4, 5, 6, 10)


def tokenize_history_pages(data) -> dict[tuple[str, int], list | None]:
    """Return tokenized rows from the latest capture of each in-range page, or None if it was never captured."""
    pages = {}
    for page in sorted(
        data.rows(HISTORY_PAGES), key=lambda page: (page.captured_at, page.page_id)
    ):
        pages.setdefault((page.symbol, page.page_no))
        if page.html is not None:
            table = parse_html(page.html).first("table", id="tblPriceHistory")
            rows = (
                [row for row in table.all("tr") if row.nearest("tbody")]
                if table
                else []
            )
            pages[page.symbol, page.page_no] = [
                " ".join(td.text for td in row.all("td")).split() for row in rows
            ]
    return {key: pages[key] for key in sorted(pages) if 1 <= key[1] <= 306}


def expected_raw_rows(data) -> list[tuple]:
    return [
        (
            symbol,
            page_no,
            row_no,
            tokens[:2] + [token.replace(",", "") for token in tokens[2:11]],
        )
        for (symbol, page_no), rows in tokenize_history_pages(data).items()
        for row_no, tokens in enumerate(rows or [])
        if len(tokens) >= 11 and (parse_date(tokens[1]) or date.max) >= date(2010, 1, 1)
    ]


def extract_features(fields: list[str]) -> tuple:
    return tuple(number(fields[index]) for index in FEATURE_INDICES)


def test_collect_extracts_raw_rows(spark, data):
    assert_rows_equal(
        queries.price_history_collect(spark, data.path),
        [(*row[:3], *row[3]) for row in expected_raw_rows(data)],
    )


def test_etl_extracts_clean_features_from_pages(spark, data):
    expected = [
        (symbol, *extract_features(fields))
        for symbol, _, _, fields in expected_raw_rows(data)
        if (parse_date(fields[1]) or is_missing(fields[1]))
        and not any(map(is_missing, fields[:1] + fields[2:]))
        and None not in extract_features(fields)
    ]
    assert_rows_equal(queries.price_history_etl(spark, data.path), expected)


def test_merge_upserts_daily_prices(spark, data):
    columns = (
        "symbol, trade_date, high_price, low_price, close_price, volume, percent_change"
    )
    daily_prices = data.sql(
        f"WITH {sql.DAILY_PRICES_CTE} SELECT {columns} FROM price_days"
    ).fetchall()
    existing = {row[:2]: row[2:] for row in daily_prices}
    merged = {key: (*values, "kept") for key, values in existing.items()}
    for symbol, _, _, fields in expected_raw_rows(data):
        key, values = (symbol, parse_date(fields[1])), extract_features(fields)
        if key[1] and (values[2] or 0) > 0:
            action = (
                "inserted"
                if key not in existing
                else "unchanged" if existing[key] == values else "revised"
            )
            merged[key] = (*values, action)
    assert_rows_equal(
        queries.price_history_merge(spark, data.path),
        [(*key, *rest) for key, rest in merged.items()],
    )


def test_page_coverage(spark, data):
    pages_by_symbol = {}
    for (symbol, page_no), rows in tokenize_history_pages(data).items():
        pages_by_symbol.setdefault(symbol, {})[page_no] = rows
    expected = []
    for symbol, pages in pages_by_symbol.items():
        missing_pages = [
            page_no
            for page_no in range(1, max(pages) + 1)
            if pages.get(page_no) is None
        ]
        repeated_pages = [
            page_no
            for page_no, rows in pages.items()
            if rows and rows == pages.get(page_no - 1)
        ]
        expected.append(
            (
                symbol,
                max(pages),
                max(pages) - len(missing_pages),
                missing_pages,
                repeated_pages,
            )
        )
    assert_rows_equal(queries.history_page_coverage(spark, data.path), expected)


def test_clean_task_runs_independently_and_overwrites_output(spark, awkward, tmp_path):
    paths = [str(tmp_path / name) for name in ("staged", "clean", "rejected")]
    pages_path = HISTORY_PAGES.path_in(awkward.path)
    jobs.run_price_history_etl(
        spark,
        pages_path,
        *paths,
        task="collect",
        page_limit=5,
        first_date=date(2024, 1, 1),
    )
    staged_header = (
        next((tmp_path / "staged").glob("*.csv")).read_text().splitlines()[0]
    )
    assert staged_header.startswith("Symbol,S.N.,Date,Txns,")

    nonexistent_path = str(tmp_path / "no-pages")
    report = jobs.run_price_history_etl(spark, nonexistent_path, *paths, task="clean")
    assert report == jobs.CleaningReport(
        n_rows=16, n_kept=12, n_dropped=1, n_rejected=3, has_missing_values=True
    )
    reasons_df = spark.read.parquet(f"{paths[2]}/clean").select("reason")
    assert_rows_equal(
        reasons_df, [("bad_high_price",), ("bad_trade_date",), ("bad_trade_date",)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{paths[2]}/collect").select("page_no", "row_no"),
        [(5, 6), (5, 9)],
    )

    jobs.run_price_history_etl(
        spark, nonexistent_path, *paths, task="clean", keep_date=True, dedupe=True
    )
    clean_df = jobs.read_clean_features(spark, paths[1], keep_date=True)
    assert clean_df.count() == 8
    assert (
        clean_df.filter("symbol = 'A' AND trade_date = DATE'2024-01-08'").count() == 1
    )


def test_cleaning_report_reconciles_row_counts(spark, awkward, tmp_path):
    output_path = str(tmp_path / "clean")
    rejects_path = str(tmp_path / "rejected")
    report = jobs.clean_price_rows(
        spark, PRICE_ROWS.path_in(awkward.path), output_path, rejects_path
    )
    assert report.n_kept + report.n_dropped + report.n_rejected == len(
        awkward.rows(PRICE_ROWS)
    )
    assert spark.read.parquet(output_path).count() == report.n_kept
    assert spark.read.parquet(rejects_path).count() == report.n_rejected


def test_cleaning_raises_if_output_would_overwrite_input(spark, tmp_path):
    with pytest.raises(ValueError, match="must lie outside"):
        jobs.clean_price_rows(
            spark,
            f"{tmp_path}/out/rows",
            f"{tmp_path}/x/../out",
            f"{tmp_path}/rejected",
        )


def test_merge_is_idempotent(spark, awkward, tmp_path):
    table_path = str(tmp_path / "prices")
    snapshots = []
    for _ in range(2):
        pages_path = HISTORY_PAGES.path_in(awkward.path)
        seed_path = PRICE_ROWS.path_in(awkward.path)
        jobs.merge_price_history(
            spark, pages_path, table_path, str(tmp_path / "rejected"), seed_path
        )
        snapshots.append(jobs.read_daily_prices(spark, table_path))
    assert collect_sorted_rows(snapshots[0].drop("action")) == collect_sorted_rows(
        snapshots[1].drop("action")
    )
    assert_rows_equal(
        snapshots[1].select("action").distinct(), [("kept",), ("unchanged",)]
    )


def test_incremental_merge_rewrites_only_affected_buckets(spark, tmp_path):
    table_path = str(tmp_path / "prices")
    rejects_path = str(tmp_path / "rejected")
    n_written = []
    for close, n_symbols in [("10", 640), ("11", 1), ("12", 0)]:
        pages = [
            (
                n,
                f"S{n}",
                1,
                make_timestamp(),
                make_history_html(make_price_fields("2024-01-07", close)),
            )
            for n in range(n_symbols)
        ]
        pages_path = write_rows(tmp_path / close, HISTORY_PAGES, pages)
        n_written.append(
            jobs.merge_price_history(spark, pages_path, table_path, rejects_path)
        )
        if n_symbols == 1:
            action_counts_df = (
                jobs.read_daily_prices(spark, table_path)
                .groupBy("close_price", "action")
                .count()
            )
            assert_rows_equal(
                action_counts_df, [(10.0, "kept", 639), (11.0, "revised", 1)]
            )
    assert n_written[0] == 640 and n_written[1] < 30 and n_written[2] == 0
    assert_rows_equal(
        jobs.read_daily_prices(spark, table_path).groupBy("action").count(),
        [("kept", 640)],
    )


def test_collect_rejects_rows_with_too_few_fields(spark, awkward, tmp_path):
    jobs.collect_price_rows(
        spark,
        HISTORY_PAGES.path_in(awkward.path),
        f"{tmp_path}/rows",
        f"{tmp_path}/rejected",
    )
    expected = [
        (*page_key, row_no, tokens)
        for page_key, rows in tokenize_history_pages(awkward).items()
        for row_no, tokens in enumerate(rows or [])
        if len(tokens) < 11
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/rejected").select(
            "symbol", "page_no", "row_no", "tokens"
        ),
        expected,
    )
    assert expected


def test_only_bonus_issue_adjusts_earlier_closes(spark):
    daily_prices = [
        (1, "110", "109"),
        (2, "110", "109"),  # minor mismatch with the prior close
        (3, "100", "100"),  # 1-for-10 bonus issue
        (4, "101", "100"),
        (5, "102", "101"),
        (4, "120", "100"),  # late correction, after the next day was published
        (7, "81", "80"),  # follows a missing trading day
        (8, "90", "89"),  # reported previous close is above the prior close
    ]
    rows = [
        ("A", *make_price_fields(f"2024-01-0{day}", close, previous=previous_close))
        for day, close, previous_close in daily_prices
    ]
    rows.append(("B", *make_price_fields("2024-01-06")))
    staged_df = spark.createDataFrame(
        [(row_id, *row) for row_id, row in enumerate(rows)], PRICE_ROWS.schema
    )
    adjusted_df = (
        series.compute_adjusted_closes(staged_df)
        .filter("symbol = 'A'")
        .selectExpr("day(trade_date)", "adjusted_close")
    )
    assert_rows_equal(
        adjusted_df,
        [(1, 100), (2, 100), (3, 100), (4, 120), (5, 102), (7, 81), (8, 90)],
    )
