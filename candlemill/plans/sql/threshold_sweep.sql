-- What each threshold selects out of sample.
WITH candidates AS (
    SELECT *, probability >= threshold_pct / 100 AS selected
    FROM (SELECT horizon, unnest(range(5, 100, 5))::INT AS threshold_pct FROM ${horizons})
    LEFT JOIN (SELECT * FROM ${scored_outcomes} WHERE is_known AND trade_date >= DATE '2024-01-01') USING (horizon)
)
SELECT
    horizon, threshold_pct,
    count(*) FILTER (selected) AS n_selected,
    avg(outperformed) FILTER (selected) AS hit_rate,
    avg(selected::INT) FILTER (outperformed = 1) AS recall,
    avg(forward_return) FILTER (selected) AS avg_return
FROM candidates
GROUP BY ALL
