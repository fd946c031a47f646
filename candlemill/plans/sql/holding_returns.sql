-- Every stock bar's return over each holding period, beside the benchmark's.
WITH stocks AS ${stocks_with_benchmark}
SELECT
    bar.id, bar.symbol, bar.trade_date, holding_days,
    later.trade_date AS outcome_date,
    later.close_price / bar.close_price - 1 AS forward_return,
    later.spy_close / nullif(bar.spy_close, 0) - 1 AS spy_forward_return
FROM (SELECT *, unnest(range(1, 151))::INT AS holding_days FROM stocks) AS bar
JOIN stocks AS later ON later.symbol = bar.symbol AND later.place = bar.place + holding_days
WHERE bar.close_price <> 0 AND later.close_price IS NOT NULL
