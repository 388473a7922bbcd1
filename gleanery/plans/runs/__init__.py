"""Job run tracking: the run table, keyed by date and job, and the scheduler's run log."""

RUN_KEY = ("dt", "dag_id")
