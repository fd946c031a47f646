-- The indicators over the stored and the added bars, from each symbol's earliest added day on.
WITH added AS MATERIALIZED (
    SELECT *, (SELECT coalesce(max(id), 0) FROM stock_data) + row_number() OVER (ORDER BY symbol, trade_date) AS id
    FROM ${ingest_bar_stream}
), panel AS (
    WITH stock_data AS (SELECT * FROM main.stock_data UNION ALL BY NAME SELECT * FROM added)
    SELECT * FROM ${indicator_panel}
)
SELECT
    symbol, trade_date,
    row_number() OVER (PARTITION BY symbol, trade_date ORDER BY id)::INT AS copy_no,
    id IN (SELECT id FROM added) AS is_new,
    * EXCLUDE (id, symbol, trade_date, first_added)
FROM panel
JOIN (SELECT symbol, min(trade_date) AS first_added FROM added GROUP BY symbol) USING (symbol)
WHERE trade_date >= first_added
