-- The valid messages, numbered within their symbol and day by arrival.
SELECT
    *,
    row_number() OVER (PARTITION BY symbol, trade_date ORDER BY msg_ts, msg_partition, msg_offset) AS arrival,
    count(*) OVER (PARTITION BY symbol, trade_date) AS n_messages
FROM ${decoded_messages}
WHERE outcome = 'valid'
