-- The indicators of each stock's newest bar, with the first arrivals in place of the stored bars.
WITH stock_data AS (
    SELECT * FROM main.stock_data WHERE false
    UNION ALL BY NAME
    SELECT *, row_number() OVER (ORDER BY symbol, trade_date) AS id FROM ${dedup_first_arrival}
)
SELECT symbol, trade_date, count(*) OVER (PARTITION BY symbol) AS n_bars, * EXCLUDE (id, symbol, trade_date)
FROM ${indicator_panel}
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
