"""Partitioning helpers for balancing tasks under data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.sources.scratch import materialize


def get_salt_bucket_count(df: DataFrame) -> int:
    """Return the number of salt buckets per hot key: the shuffle partition count, clamped to between 32 and 10,000."""
    return min(
        max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 32), 10_000
    )


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate on ``keys`` that is true for every key with more than one salt bucket's share of ``df``.

    There are fewer hot keys than salt buckets, which bounds the number of hashes collected to the driver.
    Triggers a Spark job over the key columns.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    counts = df.groupBy(F.expr(f"{key_hash} AS key_hash")).agg(
        F.expr("count(*) AS n_rows")
    )
    hot_keys = counts.filter(
        F.col("n_rows")
        > counts.agg(F.sum("n_rows") / get_salt_bucket_count(df)).scalar()
    )
    hot_hashes = [str(row.key_hash) for row in hot_keys.collect()]
    return (
        F.expr(f"{key_hash} IN ({', '.join(hot_hashes)})")
        if hot_hashes
        else F.lit(False)
    )


def materialize_range_blocks(
    df: DataFrame, order_by: Sequence[str], label: str, n_blocks: int | None = None
) -> DataFrame:
    """Range-partition by ``order_by`` into roughly equal blocks, task-sized by default, and add their ID as ``block``.

    Spark resamples the range boundaries on every execution of a plan, so the IDs are materialized before use.
    """
    partitioned = (
        df.repartitionByRange(n_blocks, *order_by)
        if n_blocks
        else df.repartitionByRange(*order_by)
    )
    return materialize(partitioned.withColumn("block", F.spark_partition_id()), label)
