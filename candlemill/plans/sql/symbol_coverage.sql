-- Each stock's rows, days and scoring progress.
SELECT
    symbol, count(*) AS n_rows, count(DISTINCT trade_date) AS n_days,
    min(trade_date) AS first_date, max(trade_date) AS last_date,
    count(*) FILTER (ml_processed) AS n_processed, max(trade_date) FILTER (ml_processed) AS last_processed_date
FROM ${stocks}
GROUP BY symbol
