-- The lookups with the day that they ask for, if it can be read.
SELECT
    *,
    CASE
        WHEN regexp_full_match(date_text, '\d{4}-\d\d?-\d\d?') AND date_text >= '0001' THEN try_cast(date_text AS DATE)
    END AS trade_date
FROM signal_requests
