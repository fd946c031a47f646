-- The range of days of each symbol of the signal file, and of all of them.
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_rows
FROM ${load_dashboard_csv}
GROUP BY ROLLUP (symbol)
HAVING n_rows > 0
