-- The first stored bar of each symbol and day.
SELECT *, count(*) OVER (PARTITION BY symbol, trade_date) - 1 AS n_set_aside
FROM ${bars}
QUALIFY id = min(id) OVER (PARTITION BY symbol, trade_date)
