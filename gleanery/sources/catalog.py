"""Append-only SQL tables in the session's catalog."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.sources.files import write_and_count


def create_table_if_absent(
    spark: SparkSession, table: str, schema: str, location: str | None = None
) -> None:
    """Create a Parquet table at ``location``, or in the warehouse by default. An existing table is unchanged.

    The table is always external, so a process that starts with an empty catalog picks up the existing files.
    """
    if not location:
        database, _, name = table.replace("`", "").lower().rpartition(".")
        location = f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri}/{name}"
    statement = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema}) USING parquet LOCATION :path"
    spark.sql(statement, args={"name": table, "path": location})


def append_positional(df: DataFrame, table: str) -> int:
    """Insert rows by column position, casting to the table's types, and return the row count.

    The insert is a single Spark write, committed only after every task succeeds. A value that
    cannot be cast fails the write and leaves the table unchanged.
    """
    target_schema = df.sparkSession.table(table).schema
    if len(target_schema) != len(df.columns):
        raise ValueError(
            f"{table} has {len(target_schema)} columns, but the rows have {len(df.columns)}"
        )
    cast_cols = {}
    for field in target_schema:
        value = F.col(f"`{field.name}`")
        cast_error = F.raise_error(
            F.concat(F.lit(f"{table}.{field.name} cannot hold "), value.cast("string"))
        )
        cast_cols[field.name] = F.when(
            value.isNotNull(), F.coalesce(value.try_cast(field.dataType), cast_error)
        )
    return write_and_count(
        df.toDF(*target_schema.names).withColumns(cast_cols),
        lambda writer: writer.insertInto(table),
    )


@contextmanager
def temporary_table_name(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. External table files are not deleted."""
    name = f"{prefix}_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
