"""DuckDB reference queries that define the expected results of the quote reports."""

from gleanery.plans.prices.sql import DAILY_PRICES_CTE
from gleanery.plans.quotes import QUOTE_PRICE_FIELDS, QUOTE_NUMERIC_FIELDS
from gleanery.plans.sql_terms import expand_template, finite_or_null

OLDEST_FIRST = "captured_at, capture_id, row_no"
NEWEST_FIRST = "captured_at DESC, capture_id DESC, row_no DESC"
_NUMERIC_FIELDS = expand_template("@", QUOTE_NUMERIC_FIELDS)
_FINITE_PRICES = expand_template(finite_or_null("@") + " AS @", QUOTE_PRICE_FIELDS)

TICKS_CTE = f"""
ticks AS (
    SELECT *, CAST(local_time AS DATE) AS local_date, symbol IS NOT NULL AND ltp > 0 AS is_priced,
           dayofweek(local_time) <= 4 AND hour(local_time) BETWEEN 11 AND 15 AS in_hours
    FROM (SELECT DISTINCT * REPLACE ({_FINITE_PRICES}), captured_at + INTERVAL 345 MINUTE AS local_time
          FROM quote_ticks)
)"""

FIRST_DOCUMENTS_CTE = f"""
first_documents AS (
    SELECT * REPLACE ({_FINITE_PRICES}), count(*) OVER (PARTITION BY symbol) AS n_documents
    FROM live_market WHERE symbol IS NOT NULL QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY doc_no) = 1
)"""

_CLOSES_CTE = f"""
closes AS (
    SELECT *, local_date AS trade_date FROM ticks WHERE is_priced AND in_hours
    QUALIFY row_number() OVER (PARTITION BY symbol, local_date ORDER BY {NEWEST_FIRST}) = 1
)"""

LATEST_QUOTES = f"""
WITH {TICKS_CTE}
SELECT symbol, capture_id, captured_at, {_NUMERIC_FIELDS}, count(*) OVER (PARTITION BY symbol) AS n_ticks
FROM ticks WHERE symbol IS NOT NULL QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY {NEWEST_FIRST}) = 1
"""

LOOKED_UP_QUOTES = f"""
WITH {FIRST_DOCUMENTS_CTE}
SELECT symbol, doc_no IS NOT NULL AS is_found, doc_no, {_NUMERIC_FIELDS}, sector
FROM (SELECT DISTINCT symbol FROM price_rows) LEFT JOIN first_documents USING (symbol)
"""

QUOTE_VERSIONS = f"""
WITH {TICKS_CTE},
marked AS (
    SELECT *, lag(capture_id) OVER w IS NULL
              OR {expand_template("@ IS DISTINCT FROM lag(@) OVER w", QUOTE_NUMERIC_FIELDS, " OR ")} AS is_new
    FROM ticks WHERE symbol IS NOT NULL WINDOW w AS (PARTITION BY symbol ORDER BY {OLDEST_FIRST})
),
numbered AS (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY symbol ORDER BY {OLDEST_FIRST}) AS version_no
             FROM marked),
versions AS (SELECT symbol, version_no, min(captured_at) AS valid_from, {_NUMERIC_FIELDS}, count(*) AS n_ticks
             FROM numbered GROUP BY ALL)
SELECT symbol, version_no, valid_from, lead(valid_from) OVER (PARTITION BY symbol ORDER BY version_no) AS valid_to,
       {_NUMERIC_FIELDS}, n_ticks
FROM versions
"""

QUOTES_AT_SLOTS = f"""
WITH {TICKS_CTE},
hours AS (
    SELECT unnest(generate_series(date_trunc('day', min(local_time)) + INTERVAL 5 MINUTE, max(local_time),
                                  INTERVAL 1 HOUR)) AS local_slot
    FROM ticks
),
slots AS (SELECT local_slot - INTERVAL 345 MINUTE AS slot_at FROM hours
          WHERE dayofweek(local_slot) <= 4 AND hour(local_slot) BETWEEN 11 AND 15),
standing AS (SELECT *, lead(captured_at, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY symbol ORDER BY {OLDEST_FIRST})
                       AS replaced_at
             FROM ticks WHERE is_priced)
SELECT slot_at, symbol, captured_at AS quoted_at, ltp, quantity
FROM slots JOIN standing ON captured_at <= slot_at AND slot_at < replaced_at
"""

DAILY_BARS = f"""
WITH {TICKS_CTE}
SELECT symbol, local_date AS trade_date, first(ltp ORDER BY {OLDEST_FIRST}) AS first_ltp, max(ltp) AS max_ltp,
       min(ltp) AS min_ltp, first(ltp ORDER BY {NEWEST_FIRST}) AS last_ltp,
       first(quantity ORDER BY {NEWEST_FIRST}) AS quantity, count(*) AS n_ticks
FROM ticks WHERE is_priced AND in_hours GROUP BY 1, 2
"""

SECTOR_BREADTH = f"""
WITH {TICKS_CTE}, {_CLOSES_CTE}, {FIRST_DOCUMENTS_CTE}
SELECT trade_date, coalesce(sector, 'unknown') AS sector, count(*) AS n_symbols,
       count(*) FILTER (c.percentage_change > 0) AS n_up, count(*) FILTER (c.percentage_change < 0) AS n_down,
       count(*) FILTER (c.percentage_change = 0) AS n_flat,
       coalesce(sum(c.ltp * c.quantity) FILTER (c.quantity > 0), 0) AS traded_value
FROM closes c LEFT JOIN first_documents USING (symbol) GROUP BY 1, 2
"""

TOP_MOVERS = f"""
WITH {TICKS_CTE}, {_CLOSES_CTE}
SELECT trade_date, CASE WHEN percentage_change > 0 THEN 'gainer' ELSE 'loser' END AS side,
       CAST(row_number() OVER (PARTITION BY trade_date, percentage_change > 0
                               ORDER BY abs(percentage_change) DESC, symbol) AS INTEGER) AS place,
       symbol, ltp, percentage_change
FROM closes WHERE percentage_change <> 0 QUALIFY place <= 10
"""

RECONCILED_CLOSES = f"""
WITH {TICKS_CTE}, {_CLOSES_CTE}, {DAILY_PRICES_CTE}
SELECT symbol, trade_date, ltp AS polled_close, close_price AS published_close,
       CASE WHEN close_price IS NULL THEN 'not_published' WHEN ltp IS NULL THEN 'not_polled'
            WHEN abs(ltp - close_price) <= 0.005 THEN 'match' ELSE 'mismatch' END AS verdict
FROM closes FULL JOIN (SELECT * FROM price_days WHERE trade_date IN (SELECT trade_date FROM closes))
USING (symbol, trade_date)
"""

QUALITY_ISSUE_COUNTS = f"""
WITH {TICKS_CTE}
SELECT t.symbol, count(*) AS n_ticks, any_value(n_rows) - count(*) AS n_copies,
       count(*) FILTER (received_at > captured_at + INTERVAL 60 SECOND) AS n_late,
       count(*) FILTER ({expand_template("@ IS NULL", QUOTE_NUMERIC_FIELDS, " OR ")}) AS n_incomplete,
       count(*) FILTER (high_price < low_price) AS n_inverted,
       count(*) FILTER (ltp < low_price OR ltp > high_price OR open_price < low_price OR open_price > high_price)
           AS n_out_of_range,
       count(*) FILTER (ltp <= 0 OR quantity <= 0) AS n_not_positive
FROM ticks t JOIN (SELECT symbol, count(*) AS n_rows FROM quote_ticks GROUP BY symbol) delivered
  ON t.symbol IS NOT DISTINCT FROM delivered.symbol
GROUP BY t.symbol
"""

OUTLIER_TICKS = f"""
WITH {TICKS_CTE}
SELECT capture_id, row_no, symbol, local_date, ltp, median_ltp, ltp / median_ltp AS ratio
FROM ticks JOIN (SELECT symbol, local_date, median(ltp) AS median_ltp FROM ticks WHERE is_priced
                 GROUP BY 1, 2 HAVING count(*) >= 3) USING (symbol, local_date)
WHERE is_priced AND (ltp > 2 * median_ltp OR ltp < median_ltp / 2)
"""

STALE_DOCUMENTS = """
WITH seen AS (
    SELECT symbol, max(captured_at) AS last_seen_at,
           epoch_us(max(max(captured_at)) OVER ()) - epoch_us(max(captured_at)) AS idle_micros
    FROM quote_ticks GROUP BY symbol
)
SELECT doc_no, symbol, sector, last_seen_at, idle_micros // 86400000000 AS idle_days
FROM live_market LEFT JOIN seen USING (symbol) WHERE last_seen_at IS NULL OR idle_micros > 7 * 86400000000
"""

UPSERT_PREVIEW = f"""
WITH {FIRST_DOCUMENTS_CTE},
compared AS (
    SELECT symbol, d.doc_no, q.capture_id, d.ltp AS old_ltp, q.ltp AS new_ltp, coalesce(n_documents, 0) AS n_documents,
           list_filter([{expand_template("CASE WHEN d.@ IS DISTINCT FROM q.@ THEN '@' END", QUOTE_NUMERIC_FIELDS)}],
                       lambda name: name IS NOT NULL) AS differing
    FROM first_documents d FULL JOIN ({LATEST_QUOTES}) q USING (symbol)
)
SELECT symbol,
       CASE WHEN doc_no IS NULL THEN 'insert' WHEN capture_id IS NULL THEN 'untouched'
            WHEN len(differing) = 0 THEN 'unchanged' ELSE 'update' END AS change_kind,
       CASE WHEN change_kind = 'update' THEN differing ELSE [] END AS changed_fields, old_ltp, new_ltp, n_documents
FROM compared
"""

HEAVY_HITTER_SYMBOLS = """
SELECT symbol, count(*) AS n_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS n_total
FROM quote_ticks WHERE symbol IS NOT NULL GROUP BY symbol QUALIFY n_estimate >= 0.0015 * n_total
"""

EXACT_COUNTS_PER_PERIOD = """
WITH days AS (SELECT *, CAST(captured_at + INTERVAL 345 MINUTE AS DATE) AS local_date FROM quote_ticks)
SELECT grain, period_start, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols,
       count(DISTINCT capture_id) AS n_captures
FROM (SELECT 'day' AS grain, local_date AS period_start, * FROM days
      UNION ALL SELECT 'week', local_date - CAST(dayofweek(local_date) AS INTEGER), * FROM days
      UNION ALL SELECT 'all', NULL, * FROM days)
GROUP BY 1, 2
"""

SORTED_PRICES_PER_SYMBOL = f"""
WITH {TICKS_CTE} SELECT symbol, list(ltp ORDER BY ltp) AS prices FROM ticks WHERE is_priced GROUP BY symbol
"""
