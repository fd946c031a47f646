-- The rows on which a MACD line changes sides.
WITH gaps AS (
    SELECT
        id, symbol, trade_date, horizon, close_price,
        CASE horizon
            WHEN 'short' THEN macd_short - signal_short
            WHEN 'medium' THEN macd_medium - signal_medium
            ELSE macd_long - signal_long
        END AS gap
    FROM ${stock_horizons}
    JOIN ${macd} USING (id, symbol, trade_date)
)
SELECT id, symbol, trade_date, horizon, if(gap > 0, 'above', 'below') AS side, close_price
FROM gaps
WHERE abs(gap) > 1e-9 * abs(close_price)
QUALIFY sign(gap) <> sign(lag(gap) OVER (PARTITION BY symbol, horizon ORDER BY trade_date, id))
