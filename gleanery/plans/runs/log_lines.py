"""Parse the log line that a job writes on completion."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions import clock
from gleanery.functions.text import regexp_extract_or_null
from gleanery.operators.columns import with_columns_no_pushdown
from gleanery.sources.job_log import LOG_LINE_PREFIX

_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_WALL_TIME = rf"(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} {_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]{{6}})?"
_LOG_LINE_PATTERN = rf"\A{LOG_LINE_PREFIX}({_WALL_TIME})([+-]{_HOUR_MINUTE})?\.\z"


def parse_log_lines(run_log: DataFrame) -> DataFrame:
    """Parse each run's end time (UTC and local) and duration. Timestamps without an offset are treated as local.

    Empty, truncated and concatenated lines are kept, with ``is_valid`` set to false.
    """
    runs = (
        run_log.filter("log_line IS NOT NULL")
        .select("run_id", "dag_id", "started_at", "log_line")
        .distinct()
    )
    offset_text = F.nullif(
        F.regexp_extract("log_line", _LOG_LINE_PATTERN, 2), F.lit("")
    )
    parsed_cols = {
        "wall_time": regexp_extract_or_null("log_line", _LOG_LINE_PATTERN, 1).try_cast(
            "timestamp_ntz"
        ),
        "offset": offset_text.try_cast("interval hour to minute"),
    }
    ran_at = F.col("wall_time") - F.coalesce(
        "offset", clock.interval(clock.LOCAL_OFFSET)
    )
    return (
        with_columns_no_pushdown(runs, parsed_cols)
        .withColumn("ran_at", ran_at)
        .select(
            "run_id",
            "dag_id",
            F.expr("ran_at IS NOT NULL AS is_valid"),
            F.expr("nvl2(ran_at, offset IS NOT NULL, NULL) AS has_offset"),
            "ran_at",
            clock.local_time("ran_at").alias("local_time"),
            clock.count_whole_intervals(
                "started_at", "ran_at", timedelta(microseconds=1)
            ).alias("took_micros"),
        )
    )
