"""Plain-Python reference implementation of the quote jobs."""

import csv
import io
from decimal import Decimal

from gleanery.sources.tables import LIVE_MARKET, MARKET_PAGES, QUOTE_FILES
from tests.support.datasets import Dataset
from tests.support.plain import finite_or_none, is_missing, number, parse_html, whole

NUMERIC_COLUMNS = [
    "ltp",
    "percentage_change",
    "high_price",
    "low_price",
    "open_price",
    "quantity",
]
HEADER_TO_COLUMN = dict(
    zip(
        ["LTP", "Percentage_Change", "High", "Low", "Open", "Quantity"], NUMERIC_COLUMNS
    )
)


def read_captures(dataset: Dataset) -> list:
    """Return deduplicated captures in capture order, each with its parsed ``quotes`` and ``outcome``."""
    pages = {page.capture_id: page for page in dataset.rows(MARKET_PAGES)}.values()
    for page in pages:
        page.quotes, page.outcome = [], "fetch_failed"
        if page.html is not None and (page.http_status or 999) < 400:
            table = parse_html(page.html).first(
                "table", exact="table table-hover live-trading sortable"
            )
            body = table and table.first("tbody")
            page.quotes = (
                [
                    _parse_quote([cell.text for cell in row.all("td")])
                    for row in body.all("tr")
                ]
                if body
                else []
            )
            page.outcome = (
                "no_table"
                if not body
                else "bad_row" if any(q[-1] for q in page.quotes) else "ok"
            )
    return sorted(pages, key=lambda page: (page.captured_at, page.capture_id))


def _parse_quote(cells: list[str]) -> tuple:
    raw_values = dict(zip(NUMERIC_COLUMNS, cells[1:] + [""] * 6))
    values = {name: number(text.replace(",", "")) for name, text in raw_values.items()}
    values["percentage_change"] = number(raw_values["percentage_change"])
    values["quantity"] = whole(raw_values["quantity"].replace(",", ""))
    error = (
        "short_row"
        if len(cells) < 7
        else next((name for name in NUMERIC_COLUMNS if values[name] is None), None)
    )
    return (cells[0] if cells else None, *values.values(), error)


def read_valid_captures(dataset: Dataset) -> list:
    return [page for page in read_captures(dataset) if page.outcome == "ok"]


def build_page_updates(pages: list) -> list[dict]:
    columns = ["symbol", *NUMERIC_COLUMNS]
    return [
        dict(zip(columns, quote), quoted_at=page.captured_at)
        for page in pages
        for quote in page.quotes
    ]


def apply_upserts(
    dataset: Dataset, updates: list[dict], *extra_fields: str
) -> list[tuple]:
    """Upsert the updates in order by symbol and return the live market rows, including ``extra_fields``."""
    documents = sorted(
        map(vars, dataset.rows(LIVE_MARKET)), key=lambda document: document["doc_no"]
    )
    first_by_symbol = {document["symbol"]: document for document in reversed(documents)}
    for document in documents:
        document.update(
            {name: finite_or_none(document[name]) for name in NUMERIC_COLUMNS},
            action="kept",
        )
    for update in updates:
        if update["symbol"] not in first_by_symbol:
            documents.append(first_by_symbol.setdefault(update["symbol"], {}))
        document = first_by_symbol[update["symbol"]]
        document.update(
            update, action="updated" if "doc_no" in document else "inserted"
        )
    fields = ["doc_no", "symbol", *NUMERIC_COLUMNS, "sector", "note", *extra_fields]
    return [tuple(map(document.get, fields)) for document in documents]


def read_quote_files(dataset: Dataset) -> list:
    """Return the quote files in staging order, each with its parsed ``header`` and ``records``."""
    staged_files = sorted(
        dataset.rows(QUOTE_FILES), key=lambda file: (file.staged_at, file.file_id)
    )
    for file in staged_files:
        file.header, *file.records = list(
            filter(None, csv.reader(io.StringIO(file.csv_text, newline="")))
        ) or [[]]
    return staged_files


def build_file_updates(file) -> list[dict]:
    """Return a file's updates, mapping columns by header name, or an empty list if the file is rejected."""
    if "Symbol" not in file.header or len(set(file.header)) < len(file.header):
        return []
    updates = []
    for record in file.records:
        if len(record) != len(file.header):
            return []
        cells = dict(zip(file.header, record))
        update = {"symbol": cells["Symbol"]}
        for header_name in HEADER_TO_COLUMN.keys() & cells.keys():
            value = number(cells[header_name])
            if header_name == "Quantity" and value is not None:
                decimal_value = Decimal(cells[header_name].strip())
                value = (
                    whole(str(int(decimal_value)))
                    if decimal_value == int(decimal_value)
                    else None
                )
            if value is None and not is_missing(cells[header_name]):
                return []
            update[HEADER_TO_COLUMN[header_name]] = value
        updates.append(update)
    return [update for update in updates if not is_missing(update["symbol"])]
