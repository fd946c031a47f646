-- The downloaded quotes from 2021 on, and whether their volume is a 64-bit number.
SELECT
    *,
    quote_ts::DATE AS trade_date,
    coalesce(isfinite(volume) AND volume >= -pow(2, 63) AND volume < pow(2, 63), false) AS volume_fits
FROM quote_history
WHERE quote_ts >= TIMESTAMP '2021-01-01'
