-- The newest bars.
SELECT id, symbol, trade_date, open_price, close_price, high_price, low_price, volume
FROM ${bars}
ORDER BY trade_date DESC, id
LIMIT 100000
