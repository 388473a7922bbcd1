"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from gleanery.plans.quotes.sql import (
    FIRST_DOCUMENTS_CTE,
    NEWEST_FIRST,
    OLDEST_FIRST,
    TICKS_CTE,
)

MARKET_HOUR_TICKS = f"""
WITH {TICKS_CTE}
SELECT capture_id, row_no, local_time, minute(local_time) = 5 AS on_schedule, symbol, ltp, quantity
FROM ticks WHERE in_hours
"""

HOURLY_BARS = f"""
WITH {TICKS_CTE}
SELECT symbol, date_trunc('hour', local_time) - INTERVAL 345 MINUTE AS bar_start,
       first(ltp ORDER BY {OLDEST_FIRST}) AS first_ltp, max(ltp) AS max_ltp, min(ltp) AS min_ltp,
       first(ltp ORDER BY {NEWEST_FIRST}) AS last_ltp, count(*) AS n_ticks
FROM ticks WHERE is_priced GROUP BY 1, 2
"""

PRICE_ALERTS = f"""
WITH {TICKS_CTE}, {FIRST_DOCUMENTS_CTE},
alerts AS (
    SELECT symbol, local_date AS trade_date, CASE WHEN percentage_change > 0 THEN 'up' ELSE 'down' END AS direction,
           min(captured_at) AS first_at, first(ltp ORDER BY {OLDEST_FIRST}) AS first_ltp,
           first(percentage_change ORDER BY abs(percentage_change) DESC) AS peak_change
    FROM ticks WHERE is_priced AND in_hours AND abs(percentage_change) >= 5 GROUP BY 1, 2, 3
)
SELECT alerts.*, sector FROM alerts LEFT JOIN first_documents USING (symbol)
"""

POLLING_SESSIONS = """
WITH marked AS (
    SELECT *, started_at > lag(started_at) OVER (PARTITION BY dag_id ORDER BY started_at) + INTERVAL 600 SECOND
              AS after_gap
    FROM (SELECT DISTINCT * FROM run_log WHERE dag_id IS NOT NULL)
)
SELECT dag_id, min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS n_runs,
       count(*) FILTER (outcome = 'failed') AS n_failed
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY dag_id ORDER BY started_at) AS session_no FROM marked)
GROUP BY dag_id, session_no
"""
