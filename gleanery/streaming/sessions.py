"""Streaming sessionization of the run log into continuous polling sessions per job."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gleanery.functions import clock
from gleanery.operators.sequences import merge_spans
from gleanery.sources.hourly import ScanBounds, HourlyTable
from gleanery.sources.tables import RUN_LOG
from gleanery.streaming.runner import batch_name, record_arrivals, run_stream

_SESSION_COLUMNS = ("dag_id", "first_at", "last_at", "n_runs", "n_failed")

# A change of 1 inserts a session and -1 retracts it. Both are partitioned by the hour in which the session ends.
_CHANGE_SCHEMA = """
    dag_id string, first_at timestamp_ntz, last_at timestamp_ntz, n_runs bigint, n_failed bigint, change bigint,
    batch string
"""


def compute_session_changes(
    published_df: DataFrame, new_runs_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return inserts and retractions for runs not yet counted in ``published_df``. A late run may merge two sessions."""
    current_sessions_df = _sum_net_changes(
        published_df.join(
            new_runs_df.select("dag_id").distinct(), "dag_id", "left_semi"
        )
    ).drop("change")
    single_run_sessions_df = new_runs_df.selectExpr(
        "dag_id",
        "started_at AS first_at",
        "started_at AS last_at",
        "1L AS n_runs",
        "bigint(is_failed) AS n_failed",
    )
    merged_df = merge_spans(
        current_sessions_df.union(single_run_sessions_df),
        ["dag_id"],
        gap,
        ["n_runs", "n_failed"],
    )
    return _sum_net_changes(
        merged_df.withColumn("change", F.lit(1)).union(
            current_sessions_df.withColumn("change", F.lit(-1))
        )
    )


def track_polling_sessions(
    spark: SparkSession,
    log_path: str,
    folder: str,
    gap_seconds: int = 600,
    drain: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Incrementally group each job's runs at most ``gap_seconds`` apart into sessions in ``folder``/sessions.

    Runs are deduplicated across batches and counted only by the first batch that contained them. Each batch
    reads only the sessions that end late enough to merge with its runs, and appends revisions and retractions
    for those that change.
    """
    changes_table = _open_changes_table(spark, folder)
    gap = timedelta(seconds=gap_seconds)
    runs_df = RUN_LOG.read_stream(spark, log_path, files_per_batch).filter(
        "dag_id IS NOT NULL"
    )
    runs_df = runs_df.selectExpr(
        "run_id", "dag_id", "started_at", "outcome <=> 'failed' AS is_failed"
    )

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        batch_key = batch_name(batch_df, batch_id)
        hours, new_runs_df = record_arrivals(
            batch_df, batch_key, f"{folder}/runs", ["run_id"], "started_at"
        )
        if not hours:
            return
        lookback_start = datetime.combine(hours[0][0], time(hours[0][1])) - gap
        hours_to_scan = changes_table.hours_from(
            (lookback_start.date(), lookback_start.hour)
        )
        changes_df = compute_session_changes(
            changes_table.read(hours_to_scan).filter(F.col("batch") != batch_key),
            new_runs_df,
            gap,
        )
        batch_bounds = ScanBounds(hours_to_scan, F.col("batch") == batch_key)
        changes_table.append_new(
            changes_df.withColumn("batch", F.lit(batch_key)),
            _SESSION_COLUMNS,
            batch_bounds,
        )

    return run_stream(runs_df, update_sessions, folder, drain)


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sessions written by ``track_polling_sessions``, excluding retracted ones."""
    return _sum_net_changes(_open_changes_table(spark, folder).read()).drop("change")


def _sum_net_changes(changes_df: DataFrame) -> DataFrame:
    return (
        changes_df.groupBy(*_SESSION_COLUMNS)
        .agg(F.expr("sum(change) AS change"))
        .filter("change != 0")
    )


def _open_changes_table(spark: SparkSession, folder: str) -> HourlyTable:
    return HourlyTable(
        spark, f"{folder}/sessions", _CHANGE_SCHEMA, clock.local_time("last_at")
    )
