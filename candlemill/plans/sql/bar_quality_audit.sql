-- One row per bar and problem.
WITH bars AS (
    SELECT
        *,
        lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date, id) AS previous,
        min(id) OVER (PARTITION BY symbol, trade_date) AS first_id
    FROM ${bars}
), checks AS (
    SELECT
        id, symbol, trade_date,
        list_count([open_price, close_price, high_price, low_price]) < 4 AS missing_price,
        volume IS NULL AS missing_volume,
        open_price <= 0 OR close_price <= 0 OR high_price <= 0 OR low_price <= 0 AS nonpositive_price,
        open_price > high_price OR close_price > high_price OR low_price > high_price
            OR open_price < low_price OR close_price < low_price AS bad_range,
        id > first_id AS repeated_day,
        close_price > 0 AND previous > 0 AND (close_price > 1.5 * previous OR previous > 1.5 * close_price) AS jump
    FROM bars
)
SELECT id, symbol, trade_date, problem
FROM checks
UNPIVOT (applies FOR problem IN (missing_price, missing_volume, nonpositive_price, bad_range, repeated_day, jump))
WHERE applies
