-- Pending rows by reason.
SELECT
    symbol,
    CASE
        WHEN place < 100 THEN 'warm_up'
        WHEN volume IS NULL OR list_count(closes) < 100 THEN 'missing_input'
        WHEN list_min(closes[:4]) = list_max(closes[:4]) THEN 'flat_price'
        ELSE 'ready'
    END AS reason,
    count(*) AS n_rows, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM ${recent_closes}
WHERE NOT ml_processed
GROUP BY ALL
