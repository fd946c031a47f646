-- The stock bars, each with its place in its series and the number of rows after it.
SELECT *, row_number() OVER series AS place, count(*) OVER (PARTITION BY symbol) - place AS rows_after
FROM ${bars}
WHERE symbol <> 'SPY'
WINDOW series AS (PARTITION BY symbol ORDER BY trade_date, id)
