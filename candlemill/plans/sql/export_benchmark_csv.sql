-- The benchmark's closes.
SELECT trade_date, close_price FROM ${bars} WHERE symbol = 'SPY'
