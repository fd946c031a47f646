-- The returns behind the trimmed out-of-sample bucket curves.
SELECT horizon, bucket, holding_days, forward_return, forward_return - spy_forward_return AS excess
FROM ${out_of_sample_buckets}
JOIN ${holding_returns} USING (id)
WHERE holding_days <= curve_rows AND rows_after >= curve_rows
