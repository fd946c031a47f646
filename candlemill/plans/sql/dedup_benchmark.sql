-- The benchmark's first stored close of each day.
SELECT trade_date, close_price AS spy_close
FROM ${bars}
WHERE symbol = 'SPY'
QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY id) = 1
