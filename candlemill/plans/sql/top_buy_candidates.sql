-- Each day's ten highest probabilities.
WITH ranked AS (
    SELECT
        horizon, trade_date,
        row_number() OVER (PARTITION BY horizon, trade_date ORDER BY probability DESC, id)::INT AS place,
        id, symbol, probability AS buy_prob, close_price
    FROM ${stock_horizons}
    WHERE probability IS NOT NULL
)
SELECT ranked.*, coalesce(web_domain, '') AS web_domain
FROM ranked
LEFT JOIN symbol_domains USING (symbol)
WHERE place <= 10
