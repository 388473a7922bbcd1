"""Helpers for overriding the shared Spark session's config in a test and measuring bytes read."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override ``spark.sql.*`` settings, restoring the original values on exit."""
    original_values = {name: spark.conf.get(f"spark.sql.{name}") for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(f"spark.sql.{name}", value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(f"spark.sql.{name}", value)


def get_bytes_read(spark: SparkSession) -> int:
    """Return the cumulative number of bytes the local session has read from files."""
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )
