-- Runs of rows in one bucket.
WITH runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY symbol, horizon, bucket ORDER BY place) AS run
    FROM ${all_time_buckets}
), spells AS (
    SELECT
        horizon, symbol, bucket, min(place) AS first_place, arg_min(id, place) AS first_id,
        min(trade_date) AS first_date, max(trade_date) AS last_date,
        count(*) AS n_rows, min(rows_after) = 0 AS is_current
    FROM runs
    GROUP BY horizon, symbol, bucket, run
)
SELECT
    horizon, first_id, symbol, bucket,
    lag(bucket) OVER (PARTITION BY symbol, horizon ORDER BY first_place) AS previous_bucket,
    first_date, last_date, n_rows, is_current
FROM spells
