"""Declarative extraction of HTML content into a single nested column.

An extractor defines both the content to extract and its Spark data type::

    links = find_all(Selector("a", "href"), record(href=attribute("href"), label=TEXT))
    pages.select("url", F.inline(extract("html", links)))

Extracted values are always strings. Splitting, casting and validation are left to native expressions.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from gleanery.functions import ColumnOrName
from gleanery.functions.markup import ROOT_ELEMENT, Page, Selector


class Extractor(NamedTuple):
    """A function that reads a value from a page element, paired with the value's Spark data type."""

    data_type: DataType
    read: Callable[[Page, int], object]


TEXT = Extractor(StringType(), Page.text)


def tag(name: str) -> Selector:
    """Select elements by tag name."""
    return Selector(name)


def by_class(tag_name: str | None, class_name: str) -> Selector:
    """Select elements whose class list contains ``class_name``."""
    return Selector(tag_name, "class", has_word=class_name)


def by_exact_class(tag_name: str | None, classes: str) -> Selector:
    """Select elements whose class attribute is exactly ``classes``."""
    return Selector(tag_name, "class", equals=classes)


def attribute(name: str) -> Extractor:
    """Extract an attribute value, or null if the attribute is missing."""
    return Extractor(StringType(), lambda page, element: page.attribute(element, name))


def first(selector: Selector, extractor: Extractor = TEXT) -> Extractor:
    """Extract the value of the first matching element, or null if there is no match."""

    def read(page: Page, parent: int) -> object:
        matches = page.find(selector, parent)
        return extractor.read(page, matches[0]) if matches else None

    return Extractor(extractor.data_type, read)


def find_all(
    selector: Selector, extractor: Extractor = TEXT, not_inside: Sequence[str] = ()
) -> Extractor:
    """Extract the values of all matches in document order, excluding those nested in a ``not_inside`` tag."""
    read_element = extractor.read

    def read(page: Page, parent: int) -> list:
        return [
            read_element(page, element)
            for element in page.find(selector, parent, not_inside)
        ]

    return Extractor(ArrayType(extractor.data_type), read)


def record(**extractors: Extractor) -> Extractor:
    """Extract several values from one element into a struct."""
    data_type = StructType(
        [
            StructField(name, extractor.data_type)
            for name, extractor in extractors.items()
        ]
    )
    read_fns = [extractor.read for extractor in extractors.values()]
    return Extractor(
        data_type,
        lambda page, element: tuple([read(page, element) for read in read_fns]),
    )


def extract(html: ColumnOrName, extractor: Extractor) -> Column:
    """Apply ``extractor`` to each page in an HTML column. Null pages return null."""
    arrow_type = to_arrow_type(extractor.data_type)

    def read_pages(pages: pa.Array) -> pa.Array:
        texts = (page.as_py() for page in pages)
        return pa.array(
            [
                None if text is None else extractor.read(Page(text), ROOT_ELEMENT)
                for text in texts
            ],
            arrow_type,
        )

    # The UDF is deterministic. Marking it nondeterministic only stops Spark from inlining the call into
    # downstream filters, which would parse every page twice.
    return F.arrow_udf(read_pages, extractor.data_type).asNondeterministic()(html)
