-- Differences from earlier closes.
SELECT
    id, symbol, trade_date,
    close_price - closes[2] AS momentum_1,
    close_price - closes[4] AS momentum_3,
    close_price - closes[6] AS momentum_5,
    close_price - closes[11] AS momentum_10,
    close_price - closes[21] AS momentum_20,
    close_price - closes[51] AS momentum_50
FROM ${recent_closes}
