-- The feeds' preferred bar for each symbol and day that is not stored.
SELECT *
FROM (SELECT * FROM ${history_bars} UNION ALL SELECT * FROM ${document_bars})
ANTI JOIN stock_data USING (symbol, trade_date)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY feed <> 'history', feed_id) = 1
