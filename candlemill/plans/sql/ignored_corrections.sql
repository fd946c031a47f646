-- Re-sent closes against the first stored ones.
SELECT
    symbol,
    count(*) AS n_compared,
    count(*) FILTER (sent.close_price <> bar.close_price) AS n_different,
    count(DISTINCT trade_date) FILTER (sent.close_price <> bar.close_price) AS n_days_different,
    max(abs(sent.close_price - bar.close_price) / nullif(abs(bar.close_price), 0)) AS max_change
FROM ${sent_bars} AS sent
JOIN ${first_stored_bars} AS bar USING (symbol, trade_date)
WHERE sent.close_price IS NOT NULL AND bar.close_price IS NOT NULL
GROUP BY symbol
