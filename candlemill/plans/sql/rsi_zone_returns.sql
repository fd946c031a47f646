-- The returns after readings in each RSI zone.
WITH readings AS (
    SELECT
        id,
        unnest([3, 7, 14, 28]) AS rsi_length,
        unnest(['short', 'short', 'medium', 'long']) AS horizon,
        round(unnest([rsi_3, rsi_7, rsi_14, rsi_28]), 6) AS reading
    FROM ${rsi}
)
SELECT
    rsi_length,
    CASE WHEN reading < 30 THEN 'oversold' WHEN reading > 70 THEN 'overbought' ELSE 'neutral' END AS rsi_zone,
    label_rows AS holding_days,
    count(*) AS n, avg(forward_return) AS avg_return, avg((forward_return > 0)::INT) AS win_rate
FROM readings
JOIN ${horizons} USING (horizon)
JOIN ${outperform_labels} USING (id, horizon)
WHERE reading IS NOT NULL AND forward_return IS NOT NULL
GROUP BY ALL
