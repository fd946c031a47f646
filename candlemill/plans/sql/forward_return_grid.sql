-- The out-of-sample holding returns.
SELECT id, symbol, trade_date, holding_days, forward_return
FROM ${holding_returns}
WHERE trade_date >= DATE '2024-01-01'
