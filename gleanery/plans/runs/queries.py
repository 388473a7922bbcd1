"""Entry points for the run table jobs and run log reports, run against the tables in a data directory.

Jobs write to a new scratch directory and return the data they wrote.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gleanery.plans.runs import log_lines, table
from gleanery.sources.scratch import new_scratch_path
from gleanery.sources.tables import DAG_RUNS, RUN_LOG


def run_table_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert every new (date, job) key with a successful run and return the run table."""
    output_dir = new_scratch_path(spark, "run-table")
    table.record_successful_runs(
        spark,
        output_dir,
        RUN_LOG.path_in(data_dir),
        seed_path=DAG_RUNS.path_in(data_dir),
    )
    return table.open_run_table(spark, output_dir).read()


def run_table_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the ``market_poll`` run for 2024-01-15 and return the run table."""
    output_dir = new_scratch_path(spark, "run-table")
    table.delete_run(
        spark,
        output_dir,
        date(2024, 1, 15),
        "market_poll",
        seed_path=DAG_RUNS.path_in(data_dir),
    )
    return table.open_run_table(spark, output_dir).read()


def run_table_bulk_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete every (date, job) key with a failed run and return the run table."""
    output_dir = new_scratch_path(spark, "run-table")
    table.delete_failed_runs(
        spark,
        output_dir,
        RUN_LOG.path_in(data_dir),
        seed_path=DAG_RUNS.path_in(data_dir),
    )
    return table.open_run_table(spark, output_dir).read()


def run_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys in the run log that would violate the run table's primary key."""
    return table.find_key_violations(
        RUN_LOG.load(spark, data_dir), DAG_RUNS.load(spark, data_dir)
    )


def run_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end time and duration of each logged run."""
    return log_lines.parse_log_lines(RUN_LOG.load(spark, data_dir))
