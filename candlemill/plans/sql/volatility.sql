-- Rolling standard deviations.
SELECT
    id, symbol, trade_date,
    if(list_count(closes[:3]) = 3, list_stddev_samp(closes[:3]), NULL) AS volatility_3,
    if(list_count(closes[:5]) = 5, list_stddev_samp(closes[:5]), NULL) AS volatility_5,
    if(list_count(closes[:10]) = 10, list_stddev_samp(closes[:10]), NULL) AS volatility_10,
    if(list_count(closes[:20]) = 20, list_stddev_samp(closes[:20]), NULL) AS volatility_20,
    if(list_count(closes[:50]) = 50, list_stddev_samp(closes[:50]), NULL) AS volatility_50,
    if(list_count(closes[:100]) = 100, list_stddev_samp(closes[:100]), NULL) AS volatility_100
FROM ${recent_closes}
