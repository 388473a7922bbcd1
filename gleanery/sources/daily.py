"""Date-partitioned tables, where an update touches only the affected partitions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gleanery.sources.files import create_empty_df, write_and_count
from gleanery.sources.folders import list_child_names, exists


class DailyTable:
    """A Parquet table partitioned by the non-null date column ``date_col``. It reads as empty until written."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, date_col: str
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._day = date_col

    def days_in(self, df: DataFrame) -> list[date]:
        """Return the distinct partition dates in ``df``. One row per date is safe to collect at any input size."""
        return [row[0] for row in df.select(self._day).distinct().collect()]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the partitions for ``days``, or all by default. Files in other partitions are not listed."""
        if days is None:
            paths = [self._path] if exists(self._spark, self._path) else []
        else:
            existing_partitions = {f"{self._day}={day}" for day in days}.intersection(
                list_child_names(self._spark, self._path)
            )
            paths = [f"{self._path}/{name}" for name in sorted(existing_partitions)]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*paths).select(*self._schema.names)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the row count."""
        return self._write(df, "append")

    def replace_days(self, df: DataFrame) -> int:
        """Overwrite only the partitions present in ``df`` and return the row count."""
        return self._write(df, "overwrite")

    def _write(self, df: DataFrame, mode: str) -> int:
        # Rebalance so that small partitions get one file and large ones are split across tasks.
        rebalanced_df = df.select(*self._schema.names).hint("rebalance", self._day)
        options = {
            "mode": mode,
            "partitionBy": self._day,
            "partitionOverwriteMode": "dynamic",
        }
        return write_and_count(
            rebalanced_df, lambda writer: writer.save(self._path, "parquet", **options)
        )
