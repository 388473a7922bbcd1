"""Extract tables and element text from arbitrary pages, for exploring a site before writing a scraper for it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.html import Selector, attribute, find_all, extract, record, tag
from gleanery.functions.text import shown_text

# Exclude the rows and cells of nested tables from the enclosing table.
_CELLS_EXTRACTOR = find_all(tag("td"), not_inside=["table", "tr"])
_BODIES_EXTRACTOR = find_all(
    tag("tbody"),
    find_all(tag("tr"), _CELLS_EXTRACTOR, not_inside=["table"]),
    not_inside=["table", "tbody"],
)
_TABLES_EXTRACTOR = find_all(
    tag("table"), record(table_class=attribute("class"), bodies=_BODIES_EXTRACTOR)
)


def extract_table_rows(pages: DataFrame, key_col: str) -> DataFrame:
    """Extract the cell text of every body row in every table, deduplicating pages by ``key_col``."""
    tables = pages.select(key_col, extract("html", _TABLES_EXTRACTOR).alias("tables"))
    return (
        tables.dropDuplicates([key_col])
        .selectExpr(key_col, "posexplode(tables) AS (table_no, parts)")
        .selectExpr(
            key_col,
            "table_no",
            "parts.table_class",
            "posexplode(flatten(parts.bodies)) AS (row_no, cells)",
        )
    )


def select_text(
    pages: DataFrame, key_col: str, selectors: Mapping[str, Selector]
) -> DataFrame:
    """Extract the visible text of each element matching a named selector. Each page is parsed only once."""
    matches_col = extract(
        "html",
        record(**{name: find_all(selector) for name, selector in selectors.items()}),
    )
    matches = pages.select(key_col, matches_col.alias("found")).select(
        key_col, "found.*"
    )
    texts = matches.unpivot(key_col, list(selectors), "selector", "texts").select(
        key_col, "selector", F.posexplode("texts")
    )
    return texts.select(
        key_col, "selector", "pos", shown_text("col").alias("shown_text")
    )
