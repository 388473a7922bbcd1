"""Extraction of raw daily rows from the captured pages of each symbol's price table."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.functions.clock import parse_date
from gleanery.functions.html import Selector, find_all, extract, first, tag
from gleanery.functions.text import split_on_whitespace
from gleanery.operators.keyed import delete_where, get_latest_per_key
from gleanery.plans.prices import PRICE_FIELDS

# Start date of the history a crawl requests, and the maximum number of pages it fetches.
FIRST_DATE = date(2010, 1, 1)
PAGE_LIMIT = 306

HISTORY_TABLE = Selector("table", "id", equals="tblPriceHistory")
_HISTORY_BODIES_EXTRACTOR = first(
    HISTORY_TABLE,
    find_all(
        tag("tbody"), find_all(tag("tr"), find_all(tag("td"))), not_inside=["tbody"]
    ),
)

ROW_POSITION = ("symbol", "page_no", "row_no")


def parse_history_pages(
    history_pages_df: DataFrame, page_limit: int = PAGE_LIMIT
) -> DataFrame:
    """Return the latest capture of each symbol's pages 1 to ``page_limit``, with its tokenised ``rows``.

    Captures with HTML take precedence, so ``is_captured`` is false only if every capture of a page has null HTML.
    """
    in_range_df = history_pages_df.filter(F.col("page_no").between(1, page_limit))
    cells_df = in_range_df.withColumns(
        {
            "is_captured": F.isnotnull("html"),
            "bodies": extract("html", _HISTORY_BODIES_EXTRACTOR),
        }
    )
    row_tokens = F.transform(
        F.flatten("bodies"), lambda cells: split_on_whitespace(F.array_join(cells, " "))
    )
    captures_df = cells_df.withColumn("rows", row_tokens).drop("html", "bodies")
    return get_latest_per_key(
        captures_df, ["symbol", "page_no"], ["is_captured", "captured_at", "page_id"]
    )


def explode_table_rows(pages_df: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per HTML table row, with its position and ``tokens``."""
    return pages_df.selectExpr(
        "symbol", "page_no", "posexplode(rows) AS (row_no, tokens)"
    )


def get_short_rows(rows_df: DataFrame) -> DataFrame:
    """Return rows with too few tokens. An empty cell shifts all later tokens, making the whole row unusable."""
    short_df = rows_df.filter(f"size(tokens) < {len(PRICE_FIELDS)}")
    return short_df.selectExpr(*ROW_POSITION, "tokens", "'short_row' AS reason")


def extract_raw_price_rows(
    rows_df: DataFrame, first_date: date = FIRST_DATE
) -> DataFrame:
    """Return complete rows as eleven string fields with thousands separators removed.

    Rows dated before ``first_date`` are filtered out.
    """
    field_exprs = [
        (
            f"get(tokens, {i}) AS {name}"
            if name in ("sn", "trade_date")
            else f"replace(get(tokens, {i}), ',') AS {name}"
        )
        for i, name in enumerate(PRICE_FIELDS)
    ]
    complete_df = rows_df.filter(f"size(tokens) >= {len(PRICE_FIELDS)}").selectExpr(
        *ROW_POSITION, *field_exprs
    )
    return delete_where(
        complete_df,
        parse_date("trade_date") < F.lit(first_date.isoformat()).cast("date"),
    )


def compute_page_coverage(pages_df: DataFrame) -> DataFrame:
    """List the pages to recapture for each symbol: missing pages and duplicates of the previous page.

    The page limit bounds the row count per symbol, so window partitions and collected arrays stay small.
    """
    page_window = Window.partitionBy("symbol").orderBy("page_no")
    repeats_previous = F.lag(F.expr("(page_no + 1 AS page_no, rows)")).over(
        page_window
    ) == F.struct("page_no", "rows")
    flagged_df = pages_df.withColumn(
        "is_stuck", repeats_previous & F.expr("array_size(rows) > 0")
    )
    return flagged_df.groupBy("symbol").agg(
        F.expr("max(page_no) AS last_page"),
        F.expr("count_if(is_captured) AS n_pages"),
        F.expr(
            "array_except(sequence(1, max(page_no)), collect_list(if(is_captured, page_no, NULL))) AS absent_pages"
        ),
        F.expr("sort_array(collect_list(if(is_stuck, page_no, NULL))) AS stuck_pages"),
    )
