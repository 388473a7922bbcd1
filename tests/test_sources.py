"""Tests for snapshot tables, idempotent writes, CSV I/O and scratch directories."""

import tempfile
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gleanery.sources.daily import DailyTable
from gleanery.sources.files import append_new, read_csv_inferred, overwrite_csv
from gleanery.sources.hourly import HourlyTable
from gleanery.sources.scratch import new_scratch_path
from gleanery.sources.snapshots import SnapshotTable
from tests.support.compare import assert_rows_equal
from tests.support.settings import settings

MONDAY = date(2024, 1, 8)
TUESDAY = date(2024, 1, 9)
DAILY_SCHEMA = "id int, day date"


def test_failed_publish_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    table.publish(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        table.publish(
            table.read().selectExpr("if(id < 2, id, raise_error('broken')) AS id")
        )
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])
    table.publish(table.read().filter("id = 1"))
    assert_rows_equal(table.read(), [(1,)])


def test_writer_expires_only_its_own_snapshots(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id bigint").publish(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path), "id bigint", keep=1)
    for _ in range(3):
        table.publish(table.read().selectExpr("id + 1 AS id"))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "v00000000",
        "v00000003",
    ]
    assert_rows_equal(table.read(), [(3,)])


def test_append_new_is_idempotent(spark, tmp_path):
    unpartitioned_path = str(tmp_path / "flat")
    table = HourlyTable(
        spark,
        str(tmp_path / "hourly"),
        DAILY_SCHEMA,
        F.col("day").cast("timestamp_ntz"),
    )
    batches = [
        [(1, MONDAY), (1, MONDAY)],
        [(1, MONDAY), (2, MONDAY), (3, TUESDAY)],
        [(3, TUESDAY)],
    ]
    for batch, n_new in zip(batches, [1, 2, 0]):
        df = spark.createDataFrame(batch, DAILY_SCHEMA)
        assert (
            append_new(df, unpartitioned_path, ["id"])
            == table.append_new(df, ["id"])
            == n_new
        )
    assert_rows_equal(spark.read.parquet(unpartitioned_path), batches[1])
    assert_rows_equal(table.read(), batches[1])


def test_daily_partitions_are_overwritten_and_read_independently(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), DAILY_SCHEMA, "day")
    for rows in ([(1, MONDAY), (2, TUESDAY)], [(3, TUESDAY)]):
        table.replace_days(spark.createDataFrame(rows, DAILY_SCHEMA))
    assert_rows_equal(table.read(), [(1, MONDAY), (3, TUESDAY)])
    assert len(table.read([TUESDAY, date(2000, 1, 1)]).inputFiles()) == 1


def test_csv_schema_inference_handles_missing_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'S.N.,Txns,change in Rs.,Note,Blank\n1,1,N/A,1d,\n2,NA,2.5,"x\n""y""",nan\n'
    )
    df = read_csv_inferred(spark, str(tmp_path), multi_line=True)
    assert df.columns == ["S.N.", "Txns", "change in Rs.", "Note", "Blank"]
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "double",
    ]
    assert_rows_equal(df, [(1, 1, None, "1d", None), (2, None, 2.5, 'x\n"y"', None)])


def test_single_csv_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n\n" + "".join(f"{n}\n" for n in range(5000)))
    with settings(spark, {"files.maxPartitionBytes": 4096}):
        rows = (
            read_csv_inferred(spark, str(tmp_path))
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert sorted(row.n for row in rows) == list(range(5000))
    assert len({row.task for row in rows}) > 4


def test_overwrite_csv_refuses_to_replace_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(ValueError, match="refusing to replace"):
            overwrite_csv(spark.range(1), str(path))


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_local_session_creates_and_reuses_one_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    first, second = (
        Path(new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "x"))
        for _ in range(2)
    )
    assert first != second
    assert [first.parent] == [second.parent] == list(tmp_path.iterdir())


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "x")
