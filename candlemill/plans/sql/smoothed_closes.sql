-- Exponential averages and signal lines, advanced one row at a time.
-- The averages have the spans 3, 5, 10, 20, 26, 50, 100, 8 and 12, in this order.
WITH RECURSIVE stocks AS MATERIALIZED (
    SELECT id, symbol, trade_date, place, close_price FROM ${stocks}
), steps AS (
    SELECT
        id, symbol, trade_date, place,
        1 AS distance,
        [close_price FOR span IN range(9)] AS averages,
        [0 * close_price FOR span IN range(3)] AS lines,
        [0 * close_price FOR span IN range(3)] AS signals
    FROM stocks
    WHERE place = 1
    UNION ALL
    SELECT
        id, symbol, trade_date, place, distance, averages,
        [averages[1] - averages[8], averages[9] - averages[5], averages[5] - averages[7]] AS new_lines,
        list_transform(
            list_zip([2 / 4, 2 / 10, 2 / 19], signals, new_lines),
            lambda z: (1 - z[1]) * coalesce(z[2], 0) + z[1] * z[3]
        )
    FROM (
        SELECT
            bar.id, bar.symbol, bar.trade_date, bar.place, step.signals,
            if(bar.close_price IS NULL, step.distance + 1, 1) AS distance,
            list_transform(
                list_zip([2 / (span + 1) FOR span IN [3, 5, 10, 20, 26, 50, 100, 8, 12]], step.averages),
                lambda z: coalesce(
                    (pow(1 - z[1], step.distance) * z[2] + z[1] * bar.close_price)
                        / (pow(1 - z[1], step.distance) + z[1]),
                    z[2],
                    bar.close_price
                )
            ) AS averages
        FROM steps AS step
        JOIN stocks AS bar ON bar.symbol = step.symbol AND bar.place = step.place + 1
    )
)
SELECT
    id, symbol, trade_date,
    averages[1] AS ema_3, averages[2] AS ema_5, averages[3] AS ema_10, averages[4] AS ema_20,
    averages[5] AS ema_26, averages[6] AS ema_50, averages[7] AS ema_100,
    lines[1] AS macd_short, signals[1] AS signal_short,
    lines[2] AS macd_medium, signals[2] AS signal_medium,
    lines[3] AS macd_long, signals[3] AS signal_long
FROM steps
