"""Market quote pipelines that load captured pages and staged files into the current-quote collection and reports."""

QUOTE_PRICE_FIELDS = (
    "ltp",
    "percentage_change",
    "high_price",
    "low_price",
    "open_price",
)
QUOTE_NUMERIC_FIELDS = (*QUOTE_PRICE_FIELDS, "quantity")
QUOTE_FIELDS = ("symbol", *QUOTE_NUMERIC_FIELDS)
DOCUMENT_FIELDS = ("doc_no", *QUOTE_FIELDS, "sector", "note")

# Header of a staged quote CSV, in the same order as QUOTE_FIELDS.
QUOTE_CSV_HEADER = (
    "Symbol",
    "LTP",
    "Percentage_Change",
    "High",
    "Low",
    "Open",
    "Quantity",
)

# Quotes are ordered by capture time, never by arrival time.
QUOTE_ORDER = ("captured_at", "capture_id", "row_no")
