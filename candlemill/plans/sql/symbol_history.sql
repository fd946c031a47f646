-- The numbered bars of the listed symbols.
SELECT
    id, symbol, trade_date, open_price, close_price, high_price, low_price, volume,
    row_number() OVER (PARTITION BY symbol ORDER BY trade_date, id)::INT AS seq
FROM ${bars}
WHERE symbol IN (SELECT symbol FROM symbol_domains)
