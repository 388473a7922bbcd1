"""DuckDB reference queries that define the expected results of the run table jobs and run log reports."""

from gleanery.sources.job_log import LOG_LINE_PREFIX

RUNS_WITH_SUCCESSES = """
SELECT dt, dag_id FROM dag_runs
UNION ALL
SELECT DISTINCT dt, dag_id FROM run_log ANTI JOIN dag_runs USING (dt, dag_id)
WHERE outcome = 'success' AND dt IS NOT NULL AND dag_id IS NOT NULL
"""

RUNS_WITHOUT_ONE_POLL = """
SELECT DISTINCT dt, dag_id FROM dag_runs
WHERE dt IS NOT NULL AND dag_id IS NOT NULL AND NOT (dt = DATE '2024-01-15' AND dag_id = 'market_poll')
"""

RUNS_WITHOUT_FAILURES = """
SELECT dt, dag_id FROM dag_runs ANTI JOIN (SELECT * FROM run_log WHERE outcome = 'failed') USING (dt, dag_id)
"""

KEY_VIOLATIONS = """
SELECT * FROM (
    SELECT p.dt, p.dag_id,
           CASE WHEN p.dt IS NULL OR p.dag_id IS NULL THEN 'null_key' WHEN s.dt IS NOT NULL THEN 'already_stored'
                WHEN n_runs > 1 THEN 'repeated' END AS violation,
           n_runs, first_run_id
    FROM (SELECT dt, dag_id, count(*) AS n_runs, min(run_id) AS first_run_id
          FROM (SELECT DISTINCT * FROM run_log) GROUP BY dt, dag_id) p
    LEFT JOIN (SELECT DISTINCT * FROM dag_runs) s ON s.dt = p.dt AND s.dag_id = p.dag_id
) WHERE violation IS NOT NULL
"""

_LOG_LINE_PATTERN = (
    rf"^{LOG_LINE_PREFIX}(\d{{4}}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{{6}})?)"
    r"(?:([+-])([01]\d|2[0-3]):([0-5]\d))?\.$"
)

PARSED_LOG_LINES = f"""
WITH split AS (
    SELECT DISTINCT *, regexp_extract(log_line, '{_LOG_LINE_PATTERN}', ['wall', 'sign', 'hh', 'mm']) AS part
    FROM run_log WHERE log_line IS NOT NULL
),
timed AS (
    SELECT *, TRY_CAST(part.sign || part.hh AS INTEGER) * 60 + TRY_CAST(part.sign || part.mm AS INTEGER) AS shift,
           CASE WHEN part.wall NOT LIKE '0000%' THEN TRY_CAST(part.wall AS TIMESTAMP) END
               - to_minutes(coalesce(shift, 345)) AS ran_at
    FROM split
)
SELECT run_id, dag_id, ran_at IS NOT NULL AS is_valid,
       CASE WHEN ran_at IS NOT NULL THEN shift IS NOT NULL END AS has_offset, ran_at,
       ran_at + INTERVAL 345 MINUTE AS local_time, epoch_us(ran_at) - epoch_us(started_at) AS took_micros
FROM timed
"""
