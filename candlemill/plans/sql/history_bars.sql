-- Each day's last quote of the downloads that did not fail.
SELECT
    symbol, trade_date,
    if(isfinite(open_price), open_price, NULL) AS open_price,
    if(isfinite(close_price), close_price, NULL) AS close_price,
    if(isfinite(high_price), high_price, NULL) AS high_price,
    if(isfinite(low_price), low_price, NULL) AS low_price,
    try_cast(trunc(volume) AS BIGINT) AS volume,
    'history' AS feed, fetch_id AS feed_id
FROM ${kept_quotes}
QUALIFY bool_and(volume_fits) OVER (PARTITION BY fetch_id, symbol)
    AND row_number() OVER (PARTITION BY fetch_id, symbol, trade_date ORDER BY row_no DESC) = 1
