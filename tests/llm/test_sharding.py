"""Tests that shards are complete, contiguously numbered and balanced for any key distribution."""

import zlib
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gleanery.llm import queries, sharding
from tests.llm.corpora import prose
from tests.support.compare import assert_rows_equal, collect_sorted_rows


def get_shard_sizes(sharded_df) -> list[int]:
    """Assert that shard and slot numbers are contiguous, then return the size of each shard."""
    shards = defaultdict(list)
    for row in sharded_df.collect():
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(len(shards)))
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return [sum(row.size for row in rows) for rows in shards.values()]


def test_shard_manifest_is_complete_and_balanced(spark, corpus):
    manifest_df = queries.shard_manifest(spark, corpus.path)
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in corpus.docs]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded_docs
    ]
    assert_rows_equal(manifest_df.drop("shard", "slot"), expected)
    if sizes := get_shard_sizes(manifest_df):
        assert len(sizes) == 40
        assert max(sizes) <= 1.05 * sum(sizes) / 40 + max(row[1] for row in expected)


def test_splits_only_hot_keys_across_shards(spark):
    df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, -1, id DIV 6) AS text", "id % 97 + 1 AS size"
    )
    sharded_df = sharding.assign_shards(df, 12, F.col("size"), F.col("text"))
    sizes = get_shard_sizes(sharded_df)
    assert len(sizes) == 12 and max(sizes) < 1.05 * min(sizes)
    assert_rows_equal(
        sharded_df.groupBy("text")
        .agg(F.count_distinct("shard").alias("n"))
        .filter("n > 1")
        .drop("n"),
        [(-1,)],
    )
    assert collect_sorted_rows(
        sharding.assign_shards(df.repartition(5), 12, F.col("size"), F.col("text"))
    ) == collect_sorted_rows(sharded_df)


def test_splits_oversized_ranges_caused_by_undersampling(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SAMPLES_PER_RANGE", 0.4)
    df = spark.range(20_000).selectExpr(
        "id AS doc_id", "string(id) AS text", "1 AS size"
    )
    sizes = get_shard_sizes(
        sharding.assign_shards(df, 20, F.col("size"), ranges_per_shard=10)
    )
    assert all(800 <= size <= 1200 for size in sizes)


def test_written_shards_contain_all_documents(spark, documents, tmp_path):
    texts = [None, "", *(prose(n, n) for n in range(1, 60))]
    sharding.write_shards(documents(texts), str(tmp_path / "shards"), 3)
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text"),
        enumerate(texts),
    )
    slots_per_file = [
        pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in tmp_path.glob("shards/*/*.parquet")
    ]
    assert slots_per_file and all(slots == sorted(slots) for slots in slots_per_file)
