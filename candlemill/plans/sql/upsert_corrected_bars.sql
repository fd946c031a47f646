-- The bars after each one's last message replaced or added it.
SELECT
    symbol, trade_date,
    row_number() OVER (PARTITION BY symbol, trade_date ORDER BY id)::INT AS copy_no,
    if(arrival IS NULL, bar.open_price, sent.open_price) AS open_price,
    if(arrival IS NULL, bar.close_price, sent.close_price) AS close_price,
    if(arrival IS NULL, bar.high_price, sent.high_price) AS high_price,
    if(arrival IS NULL, bar.low_price, sent.low_price) AS low_price,
    if(arrival IS NULL, bar.volume, sent.volume) AS volume,
    CASE
        WHEN id IS NULL THEN 'inserted'
        WHEN arrival IS NULL THEN 'unchanged'
        WHEN bar.open_price IS DISTINCT FROM sent.open_price
            OR bar.close_price IS DISTINCT FROM sent.close_price
            OR bar.high_price IS DISTINCT FROM sent.high_price
            OR bar.low_price IS DISTINCT FROM sent.low_price
            OR bar.volume IS DISTINCT FROM sent.volume THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM ${bars} AS bar
FULL JOIN (SELECT * FROM ${sent_bars} WHERE arrival = n_messages) AS sent USING (symbol, trade_date)
