-- MACD lines and their signal lines.
SELECT id, symbol, trade_date, COLUMNS('^(macd|signal)_') FROM ${smoothed_closes}
