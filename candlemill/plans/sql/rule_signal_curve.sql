-- The out-of-sample curves by rule score.
SELECT score, holding_days, count(*) AS n, avg(forward_return) AS avg_return, avg((forward_return > 0)::INT) AS win_rate
FROM ${forward_return_grid}
JOIN ${rule_signal} USING (id)
GROUP BY ALL
