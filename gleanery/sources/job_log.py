"""Job run log with one entry per successful load."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions.clock import LOCAL_ZONE
from gleanery.sources.files import append_parquet, read_parquet

# A log line consists of this prefix, the local timestamp and a trailing period.
LOG_LINE_PREFIX = "This Script ran at:  "

JOB_LOG_SCHEMA = "job string, stream_id string, batch_id bigint, ran_at timestamp_ntz, n_rows bigint, log_line string"

_LOG_ENTRY_SQL = """
    SELECT :job AS job, CAST(:stream_id AS string) AS stream_id, CAST(:batch_id AS bigint) AS batch_id,
           CAST(:ran_at AS timestamp_ntz) AS ran_at, CAST(:n_rows AS bigint) AS n_rows, :log_line AS log_line
"""


def log_run(
    spark: SparkSession,
    path: str,
    job: str,
    n_rows: int,
    stream_id: str | None = None,
    batch_id: int | None = None,
) -> None:
    """Log that ``job`` wrote ``n_rows`` rows. Streaming jobs also pass ``stream_id`` and ``batch_id``."""
    now = datetime.now(timezone.utc)
    log_entry = {
        "job": job,
        "stream_id": stream_id,
        "batch_id": batch_id,
        "ran_at": str(now.replace(tzinfo=None)),
        "n_rows": n_rows,
        "log_line": f"{LOG_LINE_PREFIX}{now.astimezone(LOCAL_ZONE)}.",
    }
    append_parquet(spark.sql(_LOG_ENTRY_SQL, args=log_entry), path)


def read_job_log(spark: SparkSession, path: str) -> DataFrame:
    """Read all entries from the job log."""
    return read_parquet(spark, path, JOB_LOG_SCHEMA)
