-- The three buckets of each stock bar side by side.
SELECT
    id, symbol, trade_date,
    max(bucket) FILTER (horizon = 'short') AS bucket_short,
    max(bucket) FILTER (horizon = 'medium') AS bucket_medium,
    max(bucket) FILTER (horizon = 'long') AS bucket_long
FROM ${all_time_buckets}
GROUP BY ALL
