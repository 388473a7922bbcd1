"""Load quote CSV files staged by other scrapers. Each file is accepted or rejected as a whole."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.csv_text import csv_records
from gleanery.functions.numbers import integral_long, plain_double, plain_long
from gleanery.functions.text import is_missing_text, null_if_missing, strip_whitespace
from gleanery.operators.columns import with_columns_no_pushdown
from gleanery.operators.keyed import upsert_by_key
from gleanery.plans.quotes import QUOTE_CSV_HEADER, QUOTE_FIELDS, QUOTE_NUMERIC_FIELDS
from gleanery.plans.quotes.history import QUOTE_HISTORY_SCHEMA
from gleanery.plans.quotes.live_market import open_live_market
from gleanery.plans.quotes.ticks import with_finite_prices
from gleanery.sources.catalog import append_positional, create_table_if_absent
from gleanery.sources.files import append_new
from gleanery.sources.job_log import log_run
from gleanery.sources.scratch import cached
from gleanery.sources.tables import QUOTE_FILES

_log = logging.getLogger(__name__)

_HEADER_BY_FIELD = dict(zip(QUOTE_FIELDS, QUOTE_CSV_HEADER))


def gather_quote_files(spark: SparkSession, csv_path: str, files_path: str) -> int:
    """Ingest a directory of CSV files into the staged files table and return the number of new files.

    ``staged_at`` is the file's modification time, so a rewritten file is ingested again as a new file.
    """
    files = spark.read.text(csv_path, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_modification_time) AS file_id",
        "timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time), TIMESTAMP_NTZ'1970') AS staged_at",
        "value AS csv_text",
    )
    return append_new(files, files_path, ["file_id"])


def split_header_and_records(files: DataFrame) -> DataFrame:
    """Split each file's CSV text into a ``header`` (null for an empty file) and ``records``."""
    return with_columns_no_pushdown(
        files, {"lines": csv_records("csv_text")}
    ).selectExpr(
        "file_id",
        "staged_at",
        "get(lines, 0) AS header",
        "slice(lines, 2, size(lines)) AS records",
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the missing values for each column of each file.

    As in pandas, an integer column with missing values is promoted to double.
    """
    file_columns = split_header_and_records(files).selectExpr(
        "file_id",
        """inline(transform(header, (name, at) -> struct(
               at AS column_no, name AS column_name, transform(records, fields -> get(fields, at)) AS cells
           )))""",
    )
    non_missing_cells = F.filter("cells", lambda cell: ~is_missing_text(cell))
    inferred_type = (
        F.when(F.size("cells") == 0, "empty")
        .when(F.forall("cells", lambda cell: F.isnotnull(plain_long(cell))), "long")
        .when(
            F.forall("present", lambda cell: F.isnotnull(plain_double(cell))), "double"
        )
        .otherwise("string")
    )
    return file_columns.withColumn("present", non_missing_cells).select(
        "file_id",
        "column_no",
        "column_name",
        inferred_type.alias("inferred_type"),
        F.expr("bigint(size(cells)) AS n_records"),
        F.expr("bigint(size(cells) - size(present)) AS n_missing"),
    )


def read_by_header(files: DataFrame) -> DataFrame:
    """Parse each file into typed ``quotes`` by header name, with a rejection ``reason`` for invalid files."""

    def parse_quote(fields: Column) -> Column:
        def get_cell(name: str) -> Column:
            return F.get(fields, f"{name}_at")

        numeric_cols = {
            name: (integral_long if name == "quantity" else plain_double)(
                get_cell(name)
            )
            for name in QUOTE_NUMERIC_FIELDS
        }
        n_non_missing = sum(
            (~is_missing_text(get_cell(name))).cast("int")
            for name in QUOTE_NUMERIC_FIELDS
        )
        return F.struct(
            null_if_missing(get_cell("symbol")).alias("symbol"),
            *(col.alias(name) for name, col in numeric_cols.items()),
            n_non_missing.alias("n_given"),
        )

    n_parsed = " + ".join(
        f"int(quote.{name} IS NOT NULL)" for name in QUOTE_NUMERIC_FIELDS
    )
    reject_reason = f"""
        CASE WHEN header IS NULL OR NOT array_contains(header, '{_HEADER_BY_FIELD["symbol"]}') THEN 'no_symbol_column'
             WHEN size(array_distinct(header)) < size(header) THEN 'repeated_column'
             WHEN exists(records, fields -> size(fields) != size(header)) THEN 'ragged_record'
             WHEN exists(quotes, quote -> {n_parsed} < quote.n_given) THEN 'bad_number' END
    """
    index_exprs = (
        f"int(array_position(header, '{header_name}')) - 1 AS {name}_at"
        for name, header_name in _HEADER_BY_FIELD.items()
    )
    indexed_files = split_header_and_records(files).selectExpr("*", *index_exprs)
    parsed_files = with_columns_no_pushdown(
        indexed_files, {"quotes": F.transform("records", parse_quote)}
    )
    return parsed_files.selectExpr(
        "file_id", "staged_at", "header", "quotes", f"{reject_reason} AS reason"
    )


def apply_files(documents: DataFrame, valid_files: DataFrame) -> DataFrame:
    """Upsert the valid files from ``read_by_header`` into the collection in staging order.

    A file updates only the numeric fields in its header, so last-write-wins applies per field. Values that
    an earlier run wrote from a newer file or page are preserved.
    """
    records = valid_files.selectExpr(
        "staged_at", "file_id", "header", "posexplode(quotes) AS (record_no, quote)"
    )
    latest_value_exprs, version_exprs = [], []
    for name in QUOTE_NUMERIC_FIELDS:
        has_column = f"array_contains(header, '{_HEADER_BY_FIELD[name]}')"
        latest_value_exprs.append(
            f"max_by(quote.{name}, if({has_column}, (staged_at, file_id, record_no), NULL)) AS {name}"
        )
        version_exprs.append(
            f"max(if({has_column}, (staged_at AS at, file_id), NULL)) AS {name}"
        )
    updates = (
        records.where("quote.symbol IS NOT NULL")
        .groupBy("quote.symbol")
        .agg(
            *map(F.expr, latest_value_exprs),
            F.expr(f"struct({', '.join(version_exprs)}) AS set_at"),
        )
    )
    documents = with_finite_prices(documents.drop("action"))
    return upsert_by_key(
        documents, updates, ["symbol"], position="doc_no", stamps="set_at"
    )


def upsert_staged_files(
    spark: SparkSession,
    files_path: str,
    collection_path: str,
    log_path: str,
    rejects_path: str,
    seed_path: str | None = None,
) -> int:
    """Parse staged quote files by header name and upsert the numeric fields they contain, keyed by symbol.

    Returns the number of documents in the collection.
    """
    collection = open_live_market(spark, collection_path, seed_path)
    with cached(read_by_header(QUOTE_FILES.read(spark, files_path))) as files:
        _quarantine_rejected_files(files, rejects_path)
        n_documents = collection.publish(
            apply_files(collection.read(), files.where("reason IS NULL"))
        )
    log_run(spark, log_path, "upsert_staged_files", n_documents)
    return n_documents


def read_by_position(files: DataFrame) -> DataFrame:
    """Parse each file's ``records``, setting a rejection ``reason`` unless each is a symbol and six numbers."""

    def has_invalid_number(fields: Column) -> Column:
        return F.exists(
            F.slice(fields, 2, len(QUOTE_NUMERIC_FIELDS)),
            lambda cell: F.isnull(plain_double(cell)),
        )

    reject_reason = F.coalesce(
        F.when(
            F.exists("records", lambda fields: F.size(fields) != len(QUOTE_FIELDS)),
            "wrong_field_count",
        ),
        F.when(F.exists("records", has_invalid_number), "bad_number"),
    )
    return split_header_and_records(files).select(
        "file_id", "staged_at", "records", reject_reason.alias("reason")
    )


def append_staged_files(
    spark: SparkSession,
    files_path: str,
    table: str,
    rejects_path: str,
    location: str | None = None,
) -> int:
    """Insert staged quote files into a SQL table by column position, creating the table if needed.

    Returns the number of rows inserted. Not idempotent: reloading a file appends duplicate rows.
    """
    create_table_if_absent(
        spark, table, f"file_id bigint, record_no int, {QUOTE_HISTORY_SCHEMA}", location
    )
    with cached(read_by_position(QUOTE_FILES.read(spark, files_path))) as files:
        _quarantine_rejected_files(files, rejects_path)
        records = files.where("reason IS NULL").selectExpr(
            "file_id", "posexplode(records) AS (record_no, fields)"
        )
        numeric_cols = (
            strip_whitespace(F.get("fields", i)) for i in range(1, len(QUOTE_FIELDS))
        )
        return append_positional(
            records.select("file_id", "record_no", F.get("fields", 0), *numeric_cols),
            table,
        )


def _quarantine_rejected_files(files: DataFrame, path: str) -> None:
    rejected_files = files.where("reason IS NOT NULL").select(
        "file_id", "staged_at", "reason"
    )
    _log.info("%d files were rejected", append_new(rejected_files, path, ["file_id"]))
