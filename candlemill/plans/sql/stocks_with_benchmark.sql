-- The stock bars with the benchmark's close of their day.
SELECT * FROM ${stocks} LEFT JOIN ${dedup_benchmark} USING (trade_date)
