-- The dashboard's chart series.
WITH pool AS ${dashboard_buckets}, gains AS (
    SELECT
        bar.horizon, holding_days,
        later.close_price / nullif(bar.close_price, 0) - 1 AS gain,
        unnest(['Baseline', if(bar.rows_after >= bar.curve_rows, upper(bar.bucket[1]) || bar.bucket[2:], NULL)])
            AS curve
    FROM (SELECT *, unnest(range(1, curve_rows + 1))::INT AS holding_days FROM pool) AS bar
    JOIN pool AS later
        ON later.symbol = bar.symbol AND later.horizon = bar.horizon
        AND later.rows_after = bar.rows_after - holding_days
)
SELECT
    horizon, curve, holding_days,
    count(*) AS n, 100 * avg(gain) AS avg_return_pct, 100 * avg((gain > 0)::INT) AS win_rate_pct
FROM gains
WHERE gain IS NOT NULL AND curve IS NOT NULL
GROUP BY horizon, curve, holding_days
QUALIFY holding_days <= max(if(curve <> 'Baseline', holding_days, NULL)) OVER (PARTITION BY horizon)
