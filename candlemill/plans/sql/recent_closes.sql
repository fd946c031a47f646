-- Each stock bar with the list of its last hundred closes, its own first.
SELECT *, list_reverse(list(close_price) OVER (series ROWS 99 PRECEDING)) AS closes
FROM ${stocks}
WINDOW series AS (PARTITION BY symbol ORDER BY trade_date, id)
