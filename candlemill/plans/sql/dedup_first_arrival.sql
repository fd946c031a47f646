-- The first valid message of each symbol and day.
SELECT symbol, trade_date, open_price, close_price, high_price, low_price, volume, msg_partition, msg_offset, n_messages
FROM ${sent_bars}
WHERE arrival = 1
