"""Utilities for caching intermediate results and materializing them so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gleanery.sources.folders import get_fs_and_path


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path in the shared folder named by ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gleanery-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to a scratch directory and read them back, so downstream steps never recompute them."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse across multiple writes and unpersist it on exit."""
    # By default a cached plan does not coalesce small shuffle partitions, and each would become an output file.
    with _temporarily_enable(
        rows.sparkSession, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files as soon as each write finishes instead of waiting for garbage collection."""
    return _temporarily_enable(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )


@contextmanager
def _temporarily_enable(spark: SparkSession, setting: str) -> Iterator[None]:
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)


class IterationCheckpoint:
    """Checkpoints the state of an iterative job to Parquet between iterations.

    Writing to Parquet truncates the lineage and gives the planner accurate size statistics, whereas the estimates
    of a natively checkpointed plan grow with every join. Each checkpoint is deleted once the next one is written.
    """

    def __init__(self, label: str):
        self._label = label
        self._own_folder: str | None = None

    def advance(self, rows: DataFrame, progress: Column) -> tuple[DataFrame, object]:
        """Checkpoint the next state and return it with the ``progress`` aggregate observed during the write."""
        spark = rows.sparkSession
        observation = Observation()
        previous_path, self._own_folder = self._own_folder, new_scratch_path(
            spark, self._label
        )
        checkpoint_df = _write_and_read_back(
            rows.observe(observation, progress.alias("progress")), self._own_folder
        )
        if previous_path:
            fs, hadoop_path = get_fs_and_path(spark, previous_path)
            fs.delete(hadoop_path, True)
        return checkpoint_df, observation.get["progress"]


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
