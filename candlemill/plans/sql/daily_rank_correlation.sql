-- Spearman's correlation of each day's probabilities and returns.
WITH ranked AS (
    SELECT
        horizon, trade_date,
        rank() OVER (PARTITION BY horizon, trade_date ORDER BY probability)
            + (count(*) OVER (PARTITION BY horizon, trade_date, probability) - 1) / 2 AS x,
        rank() OVER (PARTITION BY horizon, trade_date ORDER BY forward_return)
            + (count(*) OVER (PARTITION BY horizon, trade_date, forward_return) - 1) / 2 AS y
    FROM ${scored_outcomes}
    WHERE forward_return IS NOT NULL
)
SELECT horizon, trade_date, count(*) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS rank_corr
FROM ranked
GROUP BY ALL
