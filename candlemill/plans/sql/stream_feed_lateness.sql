-- The age of the bars by hour of arrival.
SELECT
    date_trunc('hour', msg_ts) AS hour_start, count(*) AS n_bars,
    min(age) AS min_age_days, avg(age) AS avg_age_days, max(age) AS max_age_days
FROM (SELECT msg_ts, (msg_ts::DATE - trade_date)::INT AS age FROM ${sent_bars})
GROUP BY ALL
