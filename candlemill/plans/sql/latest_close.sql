-- Each stock's last known close.
SELECT
    symbol,
    max(trade_date) FILTER (close_price IS NOT NULL) AS close_date,
    arg_max(close_price, place) AS close_price,
    ((SELECT max(trade_date) FROM ${stocks}) - close_date)::INT AS days_stale,
    coalesce(max(web_domain), '') AS web_domain
FROM ${stocks}
LEFT JOIN symbol_domains USING (symbol)
GROUP BY symbol
