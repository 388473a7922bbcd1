"""Whitespace handling, tokenization and missing-value detection for scraped text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions import ColumnOrName, as_column

# Characters with the Unicode White_Space property. By default, Spark's trim removes only the ASCII space.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

# Strings treated as missing values in CSV files and table cells. These match the default NA values in pandas.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def strip_whitespace(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def shown_text(text: ColumnOrName) -> Column:
    """Normalize whitespace as a browser does: collapse each run to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def split_on_whitespace(text: ColumnOrName) -> Column:
    """Split the text on whitespace into non-empty tokens."""
    return F.regexp_extract_all(text, F.lit(r"\P{IsWhite_Space}+"), 0)


def regexp_extract_or_null(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Extract a capture group from the first match, or return null if there is no match.

    ``regexp_extract`` returns an empty string instead, which makes a later cast throw and catch a costly exception.
    """
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def nth_line(text: ColumnOrName, index: int) -> Column:
    """Return the line at the zero-based ``index``, or null if it is out of range."""
    return F.get(F.split(text, "\n"), index)


def comma_list(text: ColumnOrName) -> Column:
    """Split comma-separated text into distinct, trimmed, non-empty items."""
    items = F.transform(F.split(text, ","), strip_whitespace)
    return F.array_distinct(F.array_remove(items, ""))


def is_missing_text(text: ColumnOrName) -> Column:
    """Return whether the text is null or exactly matches a missing-value marker. The result is never null."""
    markers = F.expr(f"array{MISSING_MARKERS!r}")
    return F.coalesce(F.array_contains(markers, as_column(text)), F.lit(True))


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~is_missing_text(text), as_column(text))
