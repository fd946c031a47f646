-- The messages in their order of arrival, cut after every 5,000th that brings a new bar.
WITH counted AS (
    SELECT *, (msg_ts, msg_partition, msg_offset) AS arrival, count(*) FILTER (outcome = 'inserted') OVER (
        ORDER BY msg_ts, msg_partition, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS inserted_before
    FROM ${message_fates}
)
SELECT
    inserted_before // 5000 + 1 AS step_no,
    count(*) AS n_messages,
    count(*) FILTER (outcome = 'inserted') AS n_inserted,
    count(*) FILTER (outcome IN ('already_stored', 'repeat', 'end_marker')) AS n_skipped,
    n_messages - n_inserted - n_skipped AS n_rejected,
    max(msg_ts) AS last_msg_ts,
    arg_max(msg_partition, arrival) AS last_partition,
    arg_max(msg_offset, arrival) AS last_offset
FROM counted
GROUP BY step_no
