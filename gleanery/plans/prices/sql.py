"""DuckDB reference queries defining the expected output of the price-history reports."""

from gleanery.plans.prices import FEATURES, PRICE_FIELDS
from gleanery.plans.sql_terms import (
    expand_template,
    is_missing,
    parse_iso_date,
    parse_double,
    parse_bigint,
)

_NUMERIC_FIELDS = PRICE_FIELDS[3:]
_NON_DATE_FIELDS = tuple(name for name in PRICE_FIELDS if name != "trade_date")

DAILY_PRICES_CTE = f"""
price_days AS (
    SELECT * FROM (
        SELECT row_id, symbol, {parse_iso_date("trade_date")} AS trade_date, {expand_template(parse_double("@") + " AS @", _NUMERIC_FIELDS)}
        FROM price_rows
    )
    WHERE trade_date IS NOT NULL AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
)"""

CLEAN_PRICE_ROWS = f"""
SELECT row_id, symbol, {parse_iso_date("p.trade_date")} AS trade_date, {expand_template(parse_double("p.@") + " AS @", FEATURES)}
FROM price_rows p
WHERE NOT ({expand_template(is_missing("p.@"), _NON_DATE_FIELDS, " OR ")})
  AND {expand_template(parse_double("p.@") + " IS NOT NULL", FEATURES, " AND ")}
  AND ({is_missing("p.trade_date")} OR {parse_iso_date("p.trade_date")} IS NOT NULL)
"""

DISTINCT_PRICE_ROWS = f"""
SELECT min(row_id) AS row_id, symbol, {expand_template("@", PRICE_FIELDS)}, count(*) AS n_copies
FROM (SELECT row_id, symbol, {expand_template(f"CASE WHEN NOT {is_missing('@')} THEN @ END AS @", PRICE_FIELDS)} FROM price_rows)
GROUP BY ALL
"""

NULL_AUDIT = f"""
WITH cells AS ({expand_template("SELECT symbol, '@' AS field_name, @ AS cell FROM price_rows", PRICE_FIELDS, " UNION ALL ")}),
judged AS (
    SELECT *, {is_missing("cell")} AS is_missing,
           CASE WHEN field_name = 'trade_date' THEN {parse_iso_date("cell")} IS NOT NULL
                WHEN field_name IN ('sn', 'txns') THEN {parse_bigint("cell")} IS NOT NULL
                ELSE {parse_double("cell")} IS NOT NULL END AS is_valid
    FROM cells
)
SELECT symbol, field_name, count(*) AS n_rows, count(*) FILTER (is_missing) AS n_missing,
       count(*) FILTER (NOT is_missing AND NOT is_valid) AS n_malformed,
       bool_or(bool_or(is_missing)) OVER (PARTITION BY symbol) AS symbol_has_missing
FROM judged GROUP BY symbol, field_name
"""

FIRST_CLEAN_ROWS = f"""
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY row_id) AS INTEGER) AS place, row_id,
       {expand_template("@", FEATURES)}, count(*) OVER (PARTITION BY symbol) AS n_clean
FROM ({CLEAN_PRICE_ROWS}) QUALIFY place <= 5
"""

WINDOW_FIELDS = f"""
WITH {DAILY_PRICES_CTE}
SELECT symbol, trade_date, close_price, lag(close_price) OVER w AS prior_close,
       CAST(rank() OVER (PARTITION BY symbol ORDER BY close_price DESC) AS INTEGER) AS close_rank,
       sum(coalesce(volume, 0)) OVER w AS running_volume,
       avg(close_price) OVER (w ROWS 4 PRECEDING) AS mean_close_5,
       max(close_price) OVER (w RANGE INTERVAL 29 DAYS PRECEDING) AS max_close_30d
FROM price_days WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
"""

CONTINUITY_BREAKS = f"""
WITH {DAILY_PRICES_CTE},
checks AS (
    SELECT symbol, trade_date, 'previous_close' AS check_name, previous_close AS stated,
           lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS expected
    FROM price_days
    UNION ALL
    SELECT symbol, trade_date, 'price_change', price_change, close_price - previous_close FROM price_days
    UNION ALL
    SELECT symbol, trade_date, 'percent_change', percent_change, 100 * (close_price - previous_close) / previous_close
    FROM price_days WHERE previous_close <> 0
)
SELECT * FROM checks WHERE abs(stated - expected) > CASE check_name WHEN 'percent_change' THEN 0.0125 ELSE 0.005 END
"""

ADJUSTED_CLOSES = f"""
WITH {DAILY_PRICES_CTE},
numbered AS (SELECT *, dense_rank() OVER (ORDER BY trade_date) AS day_no FROM price_days),
adjustments AS (
    SELECT d.symbol, d.trade_date, d.previous_close / eve.close_price AS step
    FROM numbered d JOIN numbered eve ON eve.symbol = d.symbol AND eve.day_no = d.day_no - 1
    WHERE d.previous_close > 0 AND d.previous_close / eve.close_price <= 0.96 AND NOT EXISTS (
        FROM price_rows r
        WHERE r.symbol = d.symbol AND {parse_iso_date("r.trade_date")} = eve.trade_date
              AND {parse_double("r.close_price")} = d.previous_close
    )
)
SELECT d.symbol, d.trade_date, close_price, coalesce(product(step), 1) AS factor, close_price * factor AS adjusted_close
FROM price_days d LEFT JOIN adjustments a ON a.symbol = d.symbol AND a.trade_date > d.trade_date
GROUP BY 1, 2, 3
"""

GAP_FILLED_CLOSES = f"""
WITH {DAILY_PRICES_CTE},
wanted AS (
    SELECT symbol, trade_date
    FROM (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date FROM price_days GROUP BY symbol)
    JOIN (SELECT DISTINCT trade_date FROM price_days) ON trade_date BETWEEN first_date AND last_date
)
SELECT w.symbol, w.trade_date, d.close_price, d.trade_date AS source_date, d.trade_date < w.trade_date AS is_filled
FROM wanted w ASOF JOIN price_days d ON w.symbol = d.symbol AND w.trade_date >= d.trade_date
"""

MONTHLY_BARS = f"""
WITH {DAILY_PRICES_CTE},
months AS (
    SELECT symbol, CAST(date_trunc('month', trade_date) AS DATE) AS month_start, count(*) AS n_days,
           max(high_price) AS high_price, min(low_price) AS low_price, arg_max(close_price, trade_date) AS close_price,
           sum(volume) AS volume, sum(turnover) AS turnover
    FROM price_days GROUP BY 1, 2
)
SELECT m.*, m.close_price / earlier.close_price - 1 AS monthly_return
FROM months m
LEFT JOIN months earlier ON earlier.symbol = m.symbol AND earlier.month_start + INTERVAL 1 MONTH = m.month_start
"""

EXPONENTIAL_AVERAGES = f"""
WITH {DAILY_PRICES_CTE}
SELECT symbol, trade_date, close_price,
       list_reduce(closes, lambda mean, price: 2 / 13 * price + (1 - 2 / 13) * mean) AS ema_12,
       list_reduce(closes, lambda mean, price: 2 / 27 * price + (1 - 2 / 27) * mean) AS ema_26
FROM (SELECT *, list(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS closes FROM price_days)
"""

RISK_PROFILE = f"""
WITH {DAILY_PRICES_CTE},
own AS (
    SELECT symbol, trade_date, close_price / lag(close_price) OVER w - 1 AS own_return,
           1 - close_price / max(close_price) OVER w AS drawdown
    FROM price_days WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
paired AS (
    SELECT *, CASE WHEN own_return IS NOT NULL THEN avg(own_return) OVER (PARTITION BY trade_date) END AS market_return
    FROM own
)
SELECT symbol, count(own_return) AS n_returns, stddev_samp(own_return) AS volatility,
       CASE WHEN count(own_return) >= 10 AND count(DISTINCT market_return) > 1
            THEN covar_samp(own_return, market_return) / var_samp(market_return) END AS beta,
       max(drawdown) AS max_drawdown
FROM paired GROUP BY symbol
"""

GROWTH_TRENDS = f"""
WITH {DAILY_PRICES_CTE},
points AS (
    SELECT symbol, trade_date, close_price, ln(close_price) AS y,
           trade_date - min(trade_date) OVER (PARTITION BY symbol) AS x
    FROM price_days
),
lines AS (
    SELECT symbol, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, avg(y) AS mean_y
    FROM points GROUP BY symbol HAVING count(*) >= 10 AND count(DISTINCT close_price) > 1
)
SELECT symbol, count(*) AS n_days, max(trade_date) AS last_date, exp(slope) AS daily_factor,
       exp(intercept + slope * max(x)) AS fitted_close,
       sum(pow(y - intercept - slope * x, 2)) / sum(pow(y - mean_y, 2)) AS unexplained
FROM points JOIN lines USING (symbol) GROUP BY symbol, slope, intercept
"""

TRADING_STYLES = f"""
WITH {DAILY_PRICES_CTE}
SELECT symbol, avg(abs(percent_change)) AS mean_move, avg(ln(volume)) AS mean_log_volume
FROM price_days WHERE percent_change IS NOT NULL AND volume > 0 GROUP BY symbol HAVING count(*) >= 10
"""

NEXT_CLOSE_EXAMPLES = f"""
WITH {DAILY_PRICES_CTE}
SELECT symbol, trade_date, close_price, percent_change, lead(close_price) OVER w AS next_close,
       lead(trade_date) OVER w < DATE '2024-01-15' AS is_training
FROM price_days WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY next_close IS NOT NULL AND {expand_template("@ IS NOT NULL", FEATURES, " AND ")}
"""
