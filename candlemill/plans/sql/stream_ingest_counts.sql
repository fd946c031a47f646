-- What becomes of each partition's messages.
SELECT msg_partition, outcome, count(*) AS n_messages, max(msg_offset) AS last_offset FROM ${message_fates} GROUP BY ALL
