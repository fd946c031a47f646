-- Each bucket's returns by month.
SELECT
    horizon, date_trunc('month', trade_date)::DATE AS month_start, bucket,
    count(*) AS n, count(DISTINCT symbol) AS n_symbols,
    avg(forward_return) AS avg_return, avg((forward_return > 0)::INT) AS win_rate
FROM ${all_time_buckets}
JOIN ${outperform_labels} USING (id, symbol, trade_date, horizon)
WHERE forward_return IS NOT NULL
GROUP BY ALL
