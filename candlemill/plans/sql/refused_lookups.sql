-- The lookups that cannot be answered.
SELECT
    * EXCLUDE trade_date,
    if(horizon IN ('short', 'medium', 'long'), if(trade_date IS NULL, 'bad_date', NULL), 'unknown_horizon') AS error
FROM ${dated_requests}
WHERE error IS NOT NULL
