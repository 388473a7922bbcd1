"""Parse and validate quotes from captured market pages.

A page's rows stay in one array column until the page has been validated, so accepting or rejecting a
whole page needs no join, and page bodies are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.html import find_all, by_exact_class, extract, first, tag
from gleanery.functions.numbers import grouped_double, grouped_long, plain_double
from gleanery.operators.columns import with_columns_no_pushdown
from gleanery.sources.files import append_new

QUOTE_TABLE = by_exact_class("table", "table table-hover live-trading sortable")
QUOTE_BODY_EXTRACTOR = first(
    QUOTE_TABLE, first(tag("tbody"), find_all(tag("tr"), find_all(tag("td"))))
)

# Parsers for the cells after the symbol, in page order. The percentage change never has thousands separators.
_NUMERIC_PARSERS = {
    "ltp": grouped_double,
    "percentage_change": plain_double,
    "high_price": grouped_double,
    "low_price": grouped_double,
    "open_price": grouped_double,
    "quantity": grouped_long,
}

_OUTCOME_EXPR = """
    CASE WHEN NOT is_fetched THEN 'fetch_failed'
         WHEN quotes IS NULL THEN 'no_table'
         WHEN n_bad > 0 THEN 'bad_row'
         ELSE 'ok' END
"""


def parse_captures(pages: DataFrame) -> DataFrame:
    """Parse each delivered page into one row with typed ``quotes``, a malformed count ``n_bad`` and an ``outcome``.

    Only captures with the outcome ``ok`` may be loaded: a single malformed row means that the page's
    layout cannot be trusted.
    """
    fetched = pages.selectExpr(
        "capture_id",
        "captured_at",
        "received_at",
        "if(http_status < 400, html, NULL) AS html",
    )
    extracted = fetched.withColumns(
        {
            "is_fetched": F.isnotnull("html"),
            "body": extract("html", QUOTE_BODY_EXTRACTOR),
        }
    )
    quotes = F.transform(F.transform("body", _parse_quote), _with_error)
    return (
        with_columns_no_pushdown(extracted.drop("html"), {"quotes": quotes})
        .withColumn(
            "n_bad", F.expr("coalesce(array_size(array_compact(quotes.error)), 0)")
        )
        .withColumn("outcome", F.expr(_OUTCOME_EXPR))
        .drop("body", "is_fetched")
    )


def _parse_quote(cells: Column) -> Column:
    numeric_cols = (
        parse(F.get(cells, i)).alias(name)
        for i, (name, parse) in enumerate(_NUMERIC_PARSERS.items(), 1)
    )
    return F.struct(
        F.get(cells, 0).alias("symbol"), *numeric_cols, F.size(cells).alias("n_cells")
    )


def _with_error(quote: Column) -> Column:
    error = F.when(quote["n_cells"] <= len(_NUMERIC_PARSERS), "short_row")
    for name in _NUMERIC_PARSERS:
        error = error.when(F.isnull(quote[name]), name)
    return quote.withField("error", error).dropFields("n_cells")


def explode_quotes(captures: DataFrame) -> DataFrame:
    """Return one row per quote. ``error`` is ``short_row``, the name of the first unparseable column, or null."""
    exploded = captures.selectExpr(
        "capture_id", "captured_at", "posexplode(quotes) AS (row_no, quote)"
    )
    return exploded.select("capture_id", "row_no", "captured_at", "quote.*")


def deduplicate_captures(captures: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per ``capture_id``."""
    return captures.dropDuplicates(["capture_id"])


def get_valid_quotes(captures: DataFrame) -> DataFrame:
    """Return the quotes from captures that passed validation."""
    return explode_quotes(captures.filter("outcome = 'ok'")).drop("error")


def get_rejected_captures(captures: DataFrame) -> DataFrame:
    """Return the captures that failed validation, with the reason and the error of their first malformed row."""
    return captures.filter("outcome != 'ok'").selectExpr(
        "capture_id",
        "captured_at",
        "outcome AS reason",
        "get(array_compact(quotes.error), 0) AS first_error",
    )


def quarantine_rejected_captures(captures: DataFrame, path: str) -> int:
    """Append rejected captures not already stored at ``path`` and return the number appended."""
    return append_new(get_rejected_captures(captures), path, ["capture_id"])
