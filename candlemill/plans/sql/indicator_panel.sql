-- All indicators side by side.
SELECT *
FROM (SELECT id, symbol, trade_date, close_price, volume FROM ${stocks})
JOIN ${sma} USING (id, symbol, trade_date)
JOIN ${smoothed_closes} USING (id, symbol, trade_date)
JOIN ${momentum} USING (id, symbol, trade_date)
JOIN ${volatility} USING (id, symbol, trade_date)
JOIN ${rsi} USING (id, symbol, trade_date)
JOIN ${rule_signal} USING (id, symbol, trade_date)
