-- Whether each stock bar went on to beat the benchmark.
WITH stocks AS ${stocks_with_benchmark}
SELECT
    bar.id, bar.symbol, bar.trade_date, horizon,
    later.trade_date AS outcome_date,
    later.close_price / nullif(bar.close_price, 0) - 1 AS forward_return,
    later.spy_close / nullif(bar.spy_close, 0) - 1 AS spy_forward_return,
    if(forward_return > spy_forward_return, 1, 0) AS outperformed
FROM (SELECT * FROM stocks, ${horizons}) AS bar
LEFT JOIN stocks AS later ON later.symbol = bar.symbol AND later.place = bar.place + label_rows
