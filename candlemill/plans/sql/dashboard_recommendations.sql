-- The dashboard's lists.
SELECT
    line_no, horizon, symbol, strftime(trade_date, '%m/%d/%Y') AS date_text, bucket,
    coalesce('$' || format('{:,.2f}', close_price), 'NA') AS day_close,
    coalesce('$' || format('{:,.2f}', arg_min(close_price, rows_after) OVER (PARTITION BY symbol)), 'NA')
        AS latest_close,
    coalesce(web_domain, '') AS web_domain,
    trade_date = max(trade_date) OVER () AS is_latest_day
FROM ${dashboard_buckets}
LEFT JOIN symbol_domains USING (symbol)
