-- Runs of trading days without a bar.
WITH calendar AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS number FROM ${dedup_benchmark}
), missing AS (
    SELECT symbol, trade_date, number - row_number() OVER (PARTITION BY symbol ORDER BY number) AS gap
    FROM ${symbol_coverage}
    JOIN calendar ON trade_date BETWEEN first_date AND last_date
    ANTI JOIN stock_data USING (symbol, trade_date)
)
SELECT symbol, min(trade_date) AS first_missing, max(trade_date) AS last_missing, count(*)::INT AS n_days
FROM missing
GROUP BY symbol, gap
