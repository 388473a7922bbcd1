"""The run table, with one row per date and job. Deleting a row allows that job to be rerun for that date."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.keyed import (
    delete_keys,
    delete_where,
    select_new_rows,
    find_primary_key_violations,
)
from gleanery.plans.runs import RUN_KEY
from gleanery.sources.files import append_parquet
from gleanery.sources.snapshots import SnapshotTable
from gleanery.sources.tables import DAG_RUNS, RUN_LOG

_log = logging.getLogger(__name__)


def open_run_table(
    spark: SparkSession, path: str, seed_path: str | None = None
) -> SnapshotTable:
    """Open the run table at ``path``, creating it if needed. ``seed_path`` is an optional export to seed it from."""
    table = SnapshotTable(spark, path, DAG_RUNS.schema, seed_path)
    table.create_if_absent()
    return table


def record_successful_runs(
    spark: SparkSession, table_path: str, log_path: str, seed_path: str | None = None
) -> int:
    """Insert each new (date, job) key with a successful run once and return the number of rows inserted."""
    table = open_run_table(spark, table_path, seed_path)
    runs = table.read()
    successful_keys = (
        RUN_LOG.read(spark, log_path)
        .filter("outcome = 'success'")
        .select(*RUN_KEY)
        .dropna()
    )
    return (
        table.publish(runs.union(select_new_rows(successful_keys, runs, RUN_KEY)))
        - runs.count()
    )


def delete_run(
    spark: SparkSession,
    table_path: str,
    run_date: date,
    job: str,
    seed_path: str | None = None,
    strict: bool = False,
) -> int:
    """Create the run table if needed, validate its primary key and delete the row for ``run_date`` and ``job``.

    Returns the number of rows deleted. Null keys and duplicate rows can only originate from seed data. They are
    quarantined in the table's ``rejected`` directory with a warning, or raise ``ValueError`` if ``strict`` is set.
    """
    table = open_run_table(spark, table_path, seed_path)
    runs = table.read()
    has_null_key = "dt IS NULL OR dag_id IS NULL"
    violations = find_primary_key_violations(runs, RUN_KEY).selectExpr(
        *RUN_KEY,
        f"if({has_null_key}, 'null_key', 'repeated') AS reason",
        f"n_rows - if({has_null_key}, 0, 1) AS n_rows",
    )
    if n_rejected := violations.agg(F.sum("n_rows")).first()[0]:
        message = f"{n_rejected} rows of the run table have a null or repeated key"
        if strict:
            raise ValueError(message)
        _log.warning(message)
        append_parquet(violations, f"{table_path}/rejected")
        runs = runs.dropna().distinct()
    return _commit_deletion(
        table, runs, delete_where(runs, (runs.dt == run_date) & (runs.dag_id == job))
    )


def delete_failed_runs(
    spark: SparkSession, table_path: str, log_path: str, seed_path: str | None = None
) -> int:
    """Delete every (date, job) key with a failed run in the run log and return the number of rows deleted."""
    failed_keys = (
        RUN_LOG.read(spark, log_path).filter("outcome = 'failed'").select(*RUN_KEY)
    )
    table = open_run_table(spark, table_path, seed_path)
    return _commit_deletion(table, table.read(), delete_keys(table.read(), failed_keys))


def _commit_deletion(
    table: SnapshotTable, runs: DataFrame, remaining_runs: DataFrame
) -> int:
    n_deleted = runs.count() - table.publish(remaining_runs)
    _log.info("Deleted %d rows from the run table", n_deleted)
    return n_deleted


def find_key_violations(run_log: DataFrame, existing_runs: DataFrame) -> DataFrame:
    """Return the keys that would violate the run table's primary key if the logged runs were inserted."""
    incoming_keys = run_log.groupBy(*RUN_KEY).agg(
        F.expr("count(DISTINCT run_id) AS n_runs"),
        F.expr("min(run_id) AS first_run_id"),
    )
    violation_expr = """CASE WHEN dt IS NULL OR dag_id IS NULL THEN 'null_key'
                        WHEN is_stored THEN 'already_stored'
                        WHEN n_runs > 1 THEN 'repeated' END AS violation"""
    joined = incoming_keys.join(
        existing_runs.distinct().withColumn("is_stored", F.lit(True)),
        list(RUN_KEY),
        "left",
    )
    return joined.selectExpr(*RUN_KEY, violation_expr, "n_runs", "first_run_id").filter(
        "violation IS NOT NULL"
    )
