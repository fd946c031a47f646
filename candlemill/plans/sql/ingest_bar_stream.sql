-- The first arrivals that are not stored yet.
SELECT * EXCLUDE n_messages FROM ${dedup_first_arrival} ANTI JOIN stock_data USING (symbol, trade_date)
