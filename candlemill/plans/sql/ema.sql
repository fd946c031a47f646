-- Exponential moving averages.
SELECT id, symbol, trade_date, COLUMNS('^ema_') FROM ${smoothed_closes}
