-- Each partition's runs of messages less than an hour apart.
WITH pauses AS (
    SELECT *, coalesce(msg_ts >= lag(msg_ts) OVER arrival + INTERVAL 1 HOUR, true) AS starts_run
    FROM ${decoded_messages}
    WINDOW arrival AS (PARTITION BY msg_partition ORDER BY msg_ts, msg_offset)
), runs AS (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY msg_partition ORDER BY msg_ts, msg_offset) AS run FROM pauses
)
SELECT
    msg_partition, min(msg_ts) AS started_at, max(msg_ts) AS ended_at,
    count(*) AS n_messages, count(trade_date) AS n_valid, max(trade_date) AS newest_date,
    last(outcome ORDER BY msg_ts, msg_offset) = 'end_marker' AS finished
FROM runs
GROUP BY msg_partition, run
