"""Daily price history: ingestion from paginated tables, cleaning and time series analysis."""

PRICE_FIELDS = (
    "sn",
    "trade_date",
    "txns",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "turnover",
    "previous_close",
    "price_change",
    "percent_change",
)
FEATURES = ("high_price", "low_price", "close_price", "volume", "percent_change")

# Header of the staged price CSV, in PRICE_FIELDS order. Downstream readers expect this exact spelling.
PRICE_CSV_HEADER = (
    "S.N.",
    "Date",
    "Txns",
    "High",
    "Low",
    "Close",
    "Volume",
    "Turnover",
    "Previuos Close",
    "change in Rs.",
    "Percent Change",
)
