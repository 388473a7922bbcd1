"""Tests that compacting an hourly table keeps the same rows in fewer files and lets a stream resume appending."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gleanery.sources.hourly import HourlyTable, compact_hours
from tests.support.compare import assert_rows_equal


def test_compaction_writes_one_sorted_file_per_hour_and_preserves_deduplication(
    spark, tmp_path
):
    def make_captures(start: int, end: int):
        local_time_expr = (
            "make_timestamp_ntz(2024, 1, 7, 11 + id % 2, 0, 0) AS local_time"
        )
        return spark.range(start, end).selectExpr("id AS capture_id", local_time_expr)

    source_path = str(tmp_path / "old")
    target_path = str(tmp_path / "new")
    source_table, compacted_table = (
        HourlyTable(spark, path, make_captures(0, 1).schema, F.col("local_time"))
        for path in (source_path, target_path)
    )
    for start in (8, 0, 4):
        source_table.append_new(make_captures(start, start + 4), ["capture_id"])

    assert compact_hours(spark, source_path, target_path) == 12
    ids_per_file = [
        pq.ParquetFile(path).read()["capture_id"].to_pylist()
        for path in tmp_path.glob("new/*/*/*.parquet")
    ]
    assert sorted(ids_per_file) == [list(range(0, 12, 2)), list(range(1, 12, 2))]
    assert compacted_table.append_new(make_captures(9, 14), ["capture_id"]) == 2
    assert_rows_equal(compacted_table.read(), make_captures(0, 14).collect())

    with pytest.raises(AnalysisException, match="already exists"):
        compact_hours(spark, source_path, source_path)
    assert_rows_equal(source_table.read(), make_captures(0, 12).collect())
