"""Plain-Python reference implementation for reading the document store."""

from gleanery.sources.tables import DOC_STORE
from tests.support.plain import parse_json


def read_documents(dataset, collection: str) -> list[tuple]:
    """Return (row, parsed document) pairs for a ``catalog`` collection in storage order, skipping invalid documents."""
    rows = (
        row
        for row in dataset.rows(DOC_STORE)
        if (row.db_name, row.coll_name) == ("catalog", collection)
    )
    parsed_rows = (
        (row, parse_json(row.doc_json))
        for row in sorted(rows, key=lambda row: row.doc_no)
    )
    return [
        (row, document) for row, document in parsed_rows if isinstance(document, dict)
    ]
