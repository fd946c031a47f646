-- The benchmark's curve over all history and over 2023.
WITH series AS (
    SELECT period, close_price, row_number() OVER (PARTITION BY period ORDER BY trade_date, id) AS place
    FROM (SELECT *, unnest(['all', year(trade_date)::TEXT]) AS period FROM ${bars} WHERE symbol = 'SPY')
), gains AS (
    SELECT point.period, holding_days, bar.place, later.close_price / nullif(bar.close_price, 0) - 1 AS gain
    FROM (SELECT period, unnest(range(1, 151))::INT AS holding_days FROM unnest(['all', '2023']) AS p (period)) AS point
    LEFT JOIN series AS bar ON bar.period = point.period
    LEFT JOIN series AS later ON later.period = point.period AND later.place = bar.place + holding_days
)
SELECT
    period, holding_days, count(gain) AS n, avg(gain) AS avg_return, avg((gain > 0)::INT) AS win_rate,
    count(*) FILTER (gain > 0) / nullif(count(place), 0) AS win_rate_all_rows
FROM gains
GROUP BY ALL
