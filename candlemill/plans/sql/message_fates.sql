-- What ingest does with each message.
SELECT msg_ts, msg_partition, msg_offset, outcome FROM ${decoded_messages} WHERE outcome <> 'valid'
UNION ALL
SELECT msg_ts, msg_partition, msg_offset, if(is_stored, 'already_stored', if(arrival = 1, 'inserted', 'repeat'))
FROM ${sent_bars}
LEFT JOIN (SELECT DISTINCT symbol, trade_date, true AS is_stored FROM stock_data) USING (symbol, trade_date)
