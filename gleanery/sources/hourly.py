"""Append-only streaming tables, where each micro-batch touches only the hourly partitions it has rows for."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.operators.keyed import select_new_rows
from gleanery.sources.files import create_empty_df, write_and_count
from gleanery.sources.folders import list_child_names, exists

# A (date, hour) partition key in the market's local time.
Hour = tuple[date, int]


class ScanBounds(NamedTuple):
    """The hourly partitions and filter condition that limit the scan for duplicates of a set of rows."""

    hours: list[Hour]
    condition: Column


class HourlyTable:
    """A Parquet table partitioned by ``local_date`` and ``local_hour``, derived from the non-null ``local_time``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        local_time: Column,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition = {
            "local_date": local_time.cast("date"),
            "local_hour": F.hour(local_time),
        }

    def extent_of(self, df: DataFrame, key: str) -> ScanBounds:
        """Return the hourly partitions and ``key`` ranges covered by ``df``. Only one row per hour is collected.

        The latest hour gets a separate range, so that late-arriving rows do not force a full scan of it.
        """
        grouped_by_hour = df.withColumns(self._partition).groupBy(*self._partition)
        key_ranges = sorted(
            grouped_by_hour.agg(
                F.min(key).alias("low"), F.max(key).alias("high")
            ).collect()
        )
        range_groups = (group for group in (key_ranges[:-1], key_ranges[-1:]) if group)
        predicates = (
            F.col(key).between(
                min(row.low for row in group), max(row.high for row in group)
            )
            for group in range_groups
        )
        return ScanBounds(
            [tuple(row[:2]) for row in key_ranges],
            reduce(or_, predicates, F.lit(False)),
        )

    def hours_from(self, start_hour: Hour) -> list[Hour]:
        """Return the existing hourly partitions at or after ``start_hour``."""
        days = (
            date.fromisoformat(day) for day in self._values_in(self._path, "local_date")
        )
        return [
            hour
            for day in days
            if day >= start_hour[0]
            for hour in self._hours_of(day)
            if hour >= start_hour
        ]

    def read(self, hours: Collection[Hour] | None = None) -> DataFrame:
        """Read the partitions for ``hours``, or all by default. Files in other partitions are not listed."""
        if hours is None:
            paths = [self._path] if exists(self._spark, self._path) else []
        else:
            existing_partitions = {
                hour
                for day in {day for day, _ in hours}
                for hour in self._hours_of(day)
            }.intersection(hours)
            paths = [
                f"{self._path}/local_date={day}/local_hour={hour}"
                for day, hour in sorted(existing_partitions)
            ]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*paths).select(*self._schema.names)

    def known(
        self, df: DataFrame, keys: Sequence[str], scan_bounds: ScanBounds | None = None
    ) -> DataFrame:
        """Return the stored rows whose key appears in ``df``. The first key column should increase over time."""
        if not exists(self._spark, self._path):
            return create_empty_df(self._spark, self._schema)
        hours, condition = scan_bounds or self.extent_of(df, keys[0])
        return (
            self.read(hours)
            .filter(condition)
            .join(df.select(*keys).distinct(), list(keys), "left_semi")
        )

    def append_new(
        self, df: DataFrame, keys: Sequence[str], scan_bounds: ScanBounds | None = None
    ) -> int:
        """Append one row per key not yet in the table. Rows that share a key must be exact duplicates.

        The call is idempotent, and retrying after an interruption appends only the missing rows. Passing
        precomputed ``scan_bounds`` saves a pass over ``df``.
        """
        new_df = select_new_rows(
            df, self.known(df, keys, scan_bounds), keys
        ).withColumns(self._partition)
        columns = dict.fromkeys([*self._schema.names, *self._partition])
        # Rebalance so that small partitions get one file and large ones are split across tasks.
        rebalanced_df = new_df.select(*columns).hint("rebalance", *self._partition)
        return write_and_count(
            rebalanced_df,
            lambda writer: writer.parquet(self._path, "append", list(self._partition)),
        )

    def _hours_of(self, day: date) -> list[Hour]:
        return [
            (day, int(hour))
            for hour in self._values_in(f"{self._path}/local_date={day}", "local_hour")
        ]

    def _values_in(self, directory: str, partition_col: str) -> list[str]:
        partition_specs = (
            name.partition("=") for name in list_child_names(self._spark, directory)
        )
        return [value for name, _, value in partition_specs if name == partition_col]


def compact_hours(
    spark: SparkSession, path: str, output_path: str, key: str = "capture_id"
) -> int:
    """Compact an hourly table into fewer, larger files in a new directory, and return the row count.

    A stream writes one file per micro-batch and hour. The output has the same partitioning, so it can replace the
    table while the stream is stopped. Files are sorted by ``key`` to enable data skipping in later micro-batches.
    """
    partition_cols = ["local_date", "local_hour"]
    sorted_df = (
        spark.read.parquet(path)
        .hint("rebalance", *partition_cols)
        .sortWithinPartitions(*partition_cols, key)
    )
    return write_and_count(
        sorted_df,
        lambda writer: writer.parquet(output_path, partitionBy=partition_cols),
    )
