-- Each symbol's newest first arrival with a close.
SELECT symbol, trade_date, close_price, msg_partition, msg_offset
FROM ${dedup_first_arrival}
WHERE close_price IS NOT NULL
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
