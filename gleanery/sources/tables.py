"""Definitions and schemas of the Parquet source tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gleanery.sources.folders import is_file


@dataclass(frozen=True)
class Table:
    """A Parquet table defined by its name and DDL schema."""

    name: str
    schema: str

    def path_in(self, data_dir: str) -> str:
        """Return the path of this table under ``data_dir``."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load this table from ``data_dir``."""
        return self.read(spark, self.path_in(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the Parquet file or directory at ``path`` with this table's schema."""
        return spark.read.schema(self.schema).parquet(path)

    def read_stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream Parquet files from the directory at ``path``. A single file is read as one micro-batch."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a file path, but accepts a glob that matches only that file.
        parent_dir, separator, name = path.rpartition("/")
        return reader.parquet(
            f"{parent_dir}{separator}{{{name}}}" if is_file(spark, path) else path
        )


QUOTE_NUMERIC_FIELDS_SCHEMA = "ltp double, percentage_change double, high_price double, low_price double, open_price double, quantity bigint"
MOVIE_FIELDS_SCHEMA = (
    "list_rank bigint, movie_name string, release_year bigint, duration_in_min bigint, genre string, "
    "rating string, vote_count bigint"
)
PRICE_FIELDS_SCHEMA = (
    "sn string, trade_date string, txns string, high_price string, low_price string, close_price string, "
    "volume string, turnover string, previous_close string, price_change string, percent_change string"
)

# Typed quotes, one per row of a polled watch list. Rows with the same capture_id and row_no are duplicates.
QUOTE_TICKS = Table(
    "quote_ticks",
    "capture_id bigint, row_no int, captured_at timestamp_ntz, received_at timestamp_ntz, symbol string, "
    + QUOTE_NUMERIC_FIELDS_SCHEMA,
)

# Captured watch-list pages. Rows with the same capture_id are duplicates.
MARKET_PAGES = Table(
    "market_pages",
    "capture_id bigint, url string, captured_at timestamp_ntz, received_at timestamp_ntz, http_status int, "
    "html string",
)

# Quote CSV files delivered by other scrapers, one file per row.
QUOTE_FILES = Table(
    "quote_files", "file_id bigint, staged_at timestamp_ntz, csv_text string"
)

# An export of the current-quote collection in storage order. Symbols may be duplicated or null.
LIVE_MARKET = Table(
    "live_market",
    f"doc_no bigint, symbol string, {QUOTE_NUMERIC_FIELDS_SCHEMA}, sector string, note string",
)

# Captured pages of each symbol's daily price table, including retries.
HISTORY_PAGES = Table(
    "history_pages",
    "page_id bigint, symbol string, page_no int, captured_at timestamp_ntz, html string",
)

# Daily price rows staged as raw strings by a previous crawl. Later rows supersede earlier ones.
PRICE_ROWS = Table("price_rows", f"row_id bigint, symbol string, {PRICE_FIELDS_SCHEMA}")

# The crawler's page store, one row per fetch. page_kind is movie_list, facet or company.
WEB_PAGES = Table(
    "web_pages",
    "page_id bigint, url string, page_kind string, facet_no int, is_start boolean, fetched_at timestamp_ntz, "
    "http_status int, html string",
)

# Generic web pages.
PAGES = Table("pages", "page_id bigint, url string, html string")

# The movie collection. Each load appends a full list, so movies repeat across loads.
MOVIES = Table(
    "movies",
    f"movie_id bigint, load_id bigint, list_name string, loaded_at timestamp_ntz, {MOVIE_FIELDS_SCHEMA}",
)

# All schemaless collections in storage order. doc_json holds every document field except the ID.
DOC_STORE = Table(
    "doc_store",
    "doc_no bigint, db_name string, coll_name string, doc_id string, doc_json string",
)

# Pending insert commands for the document store.
DOC_INSERTS = Table(
    "doc_inserts",
    "command_id bigint, issued_at timestamp_ntz, db_name string, coll_name string, insert_many boolean, "
    "payload string",
)

# DAG runs, keyed by date and DAG ID.
DAG_RUNS = Table("dag_runs", "dt date, dag_id string")

# The scheduler's job run log. Rows with the same run_id are duplicates.
RUN_LOG = Table(
    "run_log",
    "run_id bigint, dag_id string, dt date, started_at timestamp_ntz, outcome string, log_line string",
)
