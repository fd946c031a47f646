-- Relative strength indexes.
WITH moves AS (
    SELECT *, coalesce(closes[1] - closes[2], 0) AS move FROM ${recent_closes}
), recent AS (
    SELECT
        *,
        list_reverse(list(greatest(move, 0)) OVER (series ROWS 27 PRECEDING)) AS gains,
        list_reverse(list(abs(move)) OVER (series ROWS 27 PRECEDING)) AS sizes
    FROM moves
    WINDOW series AS (PARTITION BY symbol ORDER BY trade_date, id)
)
SELECT
    id, symbol, trade_date,
    if(place >= 3, 100 * list_sum(gains[:3]) / nullif(list_sum(sizes[:3]), 0), NULL) AS rsi_3,
    if(place >= 7, 100 * list_sum(gains[:7]) / nullif(list_sum(sizes[:7]), 0), NULL) AS rsi_7,
    if(place >= 14, 100 * list_sum(gains[:14]) / nullif(list_sum(sizes[:14]), 0), NULL) AS rsi_14,
    if(place >= 28, 100 * list_sum(gains[:28]) / nullif(list_sum(sizes[:28]), 0), NULL) AS rsi_28
FROM recent
