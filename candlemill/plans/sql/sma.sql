-- Simple moving averages.
SELECT
    id, symbol, trade_date,
    if(list_count(closes[:3]) = 3, list_avg(closes[:3]), NULL) AS sma_3,
    if(list_count(closes[:5]) = 5, list_avg(closes[:5]), NULL) AS sma_5,
    if(list_count(closes[:10]) = 10, list_avg(closes[:10]), NULL) AS sma_10,
    if(list_count(closes[:20]) = 20, list_avg(closes[:20]), NULL) AS sma_20,
    if(list_count(closes[:26]) = 26, list_avg(closes[:26]), NULL) AS sma_26,
    if(list_count(closes[:50]) = 50, list_avg(closes[:50]), NULL) AS sma_50,
    if(list_count(closes[:100]) = 100, list_avg(closes[:100]), NULL) AS sma_100
FROM ${recent_closes}
