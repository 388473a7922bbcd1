"""File I/O for CSV, JSON Lines and Parquet directories. Every writer returns the number of rows written."""

import re
from collections.abc import Callable, Sequence
from itertools import permutations

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gleanery.functions.numbers import plain_double, plain_long
from gleanery.functions.text import null_if_missing
from gleanery.operators.keyed import select_new_rows
from gleanery.sources.folders import list_child_names, exists, qualify_path

# RFC 4180 escapes quotes by doubling and preserves surrounding whitespace; Spark defaults to backslashes and trimming.
_RFC_4180_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(?:part-|_SUCCESS|_temporary)")


def collection_path(root: str, database: str, collection: str) -> str:
    """Return the directory of a typed collection. Names are validated to prevent path traversal out of ``root``."""
    for name in (database, collection):
        if not re.fullmatch(r"[^\W_][\w-]*", name):
            raise ValueError(f"not a valid database or collection name: {name!r}")
    return f"{root.rstrip('/')}/{database}/{collection}"


def require_disjoint_paths(spark: SparkSession, *paths: str | None) -> None:
    """Raise ``ValueError`` if one path equals or contains another, since overwriting it would delete the other."""
    for parent, child in permutations(
        [qualify_path(spark, path).rstrip("/") for path in paths if path], 2
    ):
        if f"{child}/".startswith(f"{parent}/"):
            raise ValueError(f"{child} must lie outside {parent}")


def overwrite_csv(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with CSV files that have a header. Nulls and empty strings become empty fields."""
    return _replace(df, path, "csv", emptyValue="", **_RFC_4180_OPTIONS)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    header: Sequence[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files by column position. A record that does not match ``schema`` fails the job.

    Spark logs a warning if a file's header differs from ``header``, which defaults to the schema's field
    names. ``multi_line`` allows line breaks within fields but makes files non-splittable. That is fine for
    the output of ``overwrite_csv``, which writes one file per task.
    """
    output_schema = StructType.fromDDL(schema)
    file_schema = StructType(
        [
            StructField(name, field.dataType)
            for name, field in zip(header or output_schema.names, output_schema)
        ]
    )
    return spark.read.csv(
        path, file_schema, multiLine=multi_line, mode="FAILFAST", **_RFC_4180_OPTIONS
    ).toDF(*output_schema.names)


def read_csv_inferred(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with a header, inferring each column as long, double or string from all of its values.

    Spark's built-in inference treats missing-value markers such as ``N/A`` as strings. Here they become null
    and, as in pandas, promote an integer column to double. Inference takes one pass over the files. Large
    files are split across tasks unless ``multi_line`` is set to allow line breaks within fields.
    """
    raw_df = spark.read.csv(
        path,
        multiLine=multi_line,
        enforceSchema=False,
        mode="FAILFAST",
        **_RFC_4180_OPTIONS,
    )
    renamed_df = raw_df.toDF(
        *(f"column_{position}" for position in range(len(raw_df.columns)))
    )
    cleaned_cols = [null_if_missing(name) for name in renamed_df.columns]
    count_exprs = (
        F.array(F.count(plain_long(col)), F.count(plain_double(col)), F.count(col))
        for col in cleaned_cols
    )
    n_rows, *type_counts = renamed_df.select(F.count("*"), *count_exprs).first()
    typed_cols = [
        (
            plain_long(col)
            if 0 < n_rows == n_long
            else plain_double(col) if n_non_null == n_double else col
        )
        for col, (n_long, n_double, n_non_null) in zip(cleaned_cols, type_counts)
    ]
    return renamed_df.select(*typed_cols).toDF(*raw_df.columns)


def overwrite_text(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with UTF-8 text files containing the single column of ``df``."""
    return _replace(df, path, "text")


def overwrite_parquet(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with ``df`` as Parquet."""
    return _replace(df, path, "parquet")


def _replace(df: DataFrame, path: str, file_format: str, **options: object) -> int:
    """Overwrite previous Spark output. Raise ``ValueError`` on any other content, as the path is likely wrong."""
    unexpected_files = [
        name
        for name in list_child_names(df.sparkSession, path)
        if not _SPARK_OUTPUT_PATTERN.match(name)
    ]
    if unexpected_files:
        raise ValueError(
            f"refusing to replace {path}, which holds {unexpected_files[0]}"
        )
    return write_and_count(
        df, lambda writer: writer.save(path, file_format, "overwrite", **options)
    )


def append_parquet(df: DataFrame, path: str) -> int:
    """Append ``df`` as Parquet without deduplication."""
    return write_and_count(df, lambda writer: writer.parquet(path, mode="append"))


def append_new(df: DataFrame, path: str, keys: Sequence[str]) -> int:
    """Append one row per key not yet stored at ``path``. Rows that share a key must be exact duplicates.

    The call is idempotent, and retrying after an interruption appends only the missing rows.
    """
    return append_parquet(
        select_new_rows(df, read_parquet(df.sparkSession, path, df.schema), keys), path
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_empty_df(spark, schema)
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrameWriter], None]) -> int:
    """Call ``write_fn`` with the writer of ``df`` and return the row count, observed without a second pass."""
    observation = Observation()
    write_fn(df.observe(observation, F.expr("count(*) AS n_rows")).write)
    return observation.get["n_rows"]
