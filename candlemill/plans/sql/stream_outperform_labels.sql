-- The labels that the first arrivals settle.
WITH bars AS ${dedup_first_arrival}, stocks AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS place
    FROM bars
    LEFT JOIN (SELECT trade_date, close_price AS spy_close FROM bars WHERE symbol = 'SPY') USING (trade_date)
    WHERE symbol <> 'SPY'
)
SELECT
    bar.symbol, bar.trade_date, horizon,
    later.trade_date AS outcome_date,
    later.close_price / nullif(bar.close_price, 0) - 1 AS forward_return,
    later.spy_close / nullif(bar.spy_close, 0) - 1 AS spy_forward_return,
    if(forward_return > spy_forward_return, 1, 0) AS outperformed
FROM (SELECT * FROM stocks, ${horizons}) AS bar
JOIN stocks AS later ON later.symbol = bar.symbol AND later.place = bar.place + label_rows
