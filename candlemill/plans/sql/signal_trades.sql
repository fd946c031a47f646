-- Each stretch of a series up to a sell signal holds one trade if it has a buy signal, from the first of them.
WITH stretches AS (
    SELECT *, count(*) FILTER (bucket = 'sell') OVER (
        PARTITION BY horizon, symbol ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS stretch,
    {'id': id, 'day': trade_date, 'close': close_price, 'spy': benchmark.spy_close} AS bar
    FROM ${out_of_sample_buckets} LEFT JOIN ${dedup_benchmark} AS benchmark USING (trade_date)
    WHERE close_price > 0
), trades AS (
    SELECT horizon, symbol, arg_min(bar, place) FILTER (bucket = 'buy') AS opening, arg_max(bar, place) AS ending,
        bool_and(bucket <> 'sell') AS is_open
    FROM stretches
    GROUP BY horizon, symbol, stretch
    HAVING bool_or(bucket = 'buy')
)
SELECT
    horizon, opening.id AS entry_id, symbol, opening.day AS entry_date, opening.close AS entry_close,
    ending.day AS exit_date, ending.close AS exit_close, is_open,
    ending.close / opening.close - 1 AS trade_return, ending.spy / nullif(opening.spy, 0) - 1 AS spy_return
FROM trades
