-- The two feeds' latest closes side by side.
WITH latest AS (
    SELECT *
    FROM (SELECT * FROM ${history_bars} UNION ALL SELECT * FROM ${document_bars})
    QUALIFY row_number() OVER (PARTITION BY feed, symbol, trade_date ORDER BY feed_id DESC) = 1
)
SELECT
    symbol, trade_date,
    if(count(*) = 2, 'both', max(feed)) AS found_in,
    max(close_price) FILTER (feed = 'history') AS history_close,
    max(close_price) FILTER (feed = 'documents') AS document_close,
    document_close - history_close AS difference
FROM latest
GROUP BY symbol, trade_date
