-- The out-of-sample bars with at least 150 rows after them.
SELECT id, symbol, trade_date, close_price FROM ${stocks} WHERE trade_date >= DATE '2024-01-01' AND rows_after >= 150
