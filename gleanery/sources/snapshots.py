"""Snapshot-based tables that support updates and deletes, which plain Parquet cannot apply in place."""

import re
from collections import deque
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.sources.files import create_empty_df, write_and_count
from gleanery.sources.folders import list_child_names, exists, get_fs_and_path

_SNAPSHOT_NAME_PATTERN = re.compile(r"v(?P<number>[0-9]+)")
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class SnapshotTable:
    """A table stored as versioned snapshots, where the latest complete snapshot is the current state.

    Each write creates a new snapshot, so a failed run leaves the table unchanged. Before the first
    write, reads return the read-only Parquet data at ``seed_path``, or no rows if there is no seed.
    Concurrent writers are not supported.

    A long-running writer retains its last ``keep`` snapshots and deletes its older ones. Snapshots
    from previous runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        seed_path: str | None = None,
        keep: int = 30,
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._schema = schema
        self._seed_path = seed_path
        self._keep = max(keep, 1)
        self._own_folders: deque[str] = deque()

    def read(self) -> DataFrame:
        """Read the current state of the table. Columns missing from the seed data are null."""
        current_snapshot = self._current()
        source_path = (
            f"{self._path}/{current_snapshot[0]}"
            if current_snapshot
            else self._seed_path
        )
        if source_path is None:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(source_path)

    def exists(self) -> bool:
        """Return whether the table has a complete snapshot or a seed path."""
        return self._seed_path is not None or self._current() is not None

    def create_if_absent(self) -> None:
        """Write an empty initial snapshot if the table does not exist."""
        if not self.exists():
            self.publish(self.read())

    def publish(self, df: DataFrame) -> int:
        """Write ``df`` as the new current snapshot and return its row count."""
        snapshots = self._newest_first()
        next_version = int(snapshots[0]["number"]) + 1 if snapshots else 0
        snapshot_path = f"{self._path}/v{next_version:08d}"
        n_rows = write_and_count(
            df,
            lambda writer: writer.options(**_SUCCESS_MARKER_OPTIONS).parquet(
                snapshot_path
            ),
        )
        self._own_folders.append(snapshot_path)
        if len(self._own_folders) > self._keep:
            fs, hadoop_path = get_fs_and_path(self._spark, self._own_folders.popleft())
            fs.delete(hadoop_path, True)
        return n_rows

    def _newest_first(self) -> list[re.Match]:
        matches = filter(
            None,
            map(
                _SNAPSHOT_NAME_PATTERN.fullmatch,
                list_child_names(self._spark, self._path),
            ),
        )
        return sorted(matches, key=lambda match: int(match["number"]), reverse=True)

    def _current(self) -> re.Match | None:
        complete_snapshots = (
            match
            for match in self._newest_first()
            if exists(self._spark, f"{self._path}/{match[0]}/_SUCCESS")
        )
        return next(complete_snapshots, None)


class BucketedSnapshotTable:
    """A hash-bucketed snapshot table that rewrites only the buckets with changed keys. Keys are never deleted.

    Each bucket is read from the latest complete snapshot that contains it. Concurrent writers are not supported,
    and ``n_buckets`` must not change for the lifetime of the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, n_buckets: int
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._schema = schema
        self._n_buckets = n_buckets
        self._bucket = F.pmod(F.hash(key), F.lit(n_buckets))

    def exists(self) -> bool:
        """Return whether the table has a complete snapshot."""
        return any(map(self._is_complete, self._newest_first()))

    def buckets_in(self, df: DataFrame) -> list[int]:
        """Return the distinct bucket IDs of the rows in ``df``."""
        return [row[0] for row in df.select(self._bucket).distinct().collect()]

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets (all by default), flagging rows from the latest snapshot with ``is_recent``."""
        remaining = {
            f"bucket={bucket}"
            for bucket in (range(self._n_buckets) if buckets is None else buckets)
        }
        bucket_paths, latest_version = [], -1
        for version in filter(self._is_complete, self._newest_first()):
            found = remaining.intersection(
                list_child_names(self._spark, f"{self._path}/snapshot={version}")
            )
            bucket_paths += [
                f"{self._path}/snapshot={version}/{name}" for name in sorted(found)
            ]
            remaining = remaining - found
            latest_version = max(latest_version, version)
            if not remaining:
                break
        if not bucket_paths:
            return create_empty_df(self._spark, f"{self._schema}, is_recent boolean")
        df = (
            self._spark.read.schema(self._schema)
            .option("basePath", self._path)
            .parquet(*bucket_paths)
        )
        return df.withColumn("is_recent", F.col("snapshot") == latest_version).drop(
            "snapshot", "bucket"
        )

    def publish(self, changed_df: DataFrame, unchanged_df: DataFrame) -> int:
        """Rewrite the affected buckets from their changed and unchanged rows. Only ``changed_df`` is shuffled."""
        snapshot_path = (
            f"{self._path}/snapshot={max(self._newest_first(), default=-1) + 1}"
        )
        changed_df = changed_df.withColumn("bucket", self._bucket).hint(
            "rebalance", "bucket"
        )
        df = changed_df.unionByName(unchanged_df.withColumn("bucket", self._bucket))
        return write_and_count(
            df,
            lambda writer: writer.options(**_SUCCESS_MARKER_OPTIONS).parquet(
                snapshot_path, partitionBy="bucket"
            ),
        )

    def _newest_first(self) -> list[int]:
        name_parts = (
            name.partition("=") for name in list_child_names(self._spark, self._path)
        )
        return sorted(
            (int(version) for column, _, version in name_parts if column == "snapshot"),
            reverse=True,
        )

    def _is_complete(self, version: int) -> bool:
        return exists(self._spark, f"{self._path}/snapshot={version}/_SUCCESS")
