-- The return of each line of the signal file over every holding period.
WITH series AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date, line_no) AS place FROM ${load_dashboard_csv}
)
SELECT bar.line_no, bar.symbol, bar.trade_date, holding_days, later.close_price / bar.close_price - 1 AS forward_return
FROM (SELECT *, unnest(range(1, 151))::INT AS holding_days FROM series) AS bar
JOIN series AS later ON later.symbol = bar.symbol AND later.place = bar.place + holding_days
WHERE bar.close_price <> 0 AND later.close_price IS NOT NULL
