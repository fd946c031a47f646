-- Failed downloads, skipped entries and responses without entries.
SELECT 'history' AS feed, fetch_id AS feed_id, symbol, 'bad_volume' AS reason, min(trade_date)::TEXT AS detail
FROM ${kept_quotes}
WHERE NOT volume_fits
GROUP BY ALL
UNION ALL
SELECT feed, feed_id, symbol, reason, day FROM ${document_entries} WHERE reason IS NOT NULL
UNION ALL
SELECT 'documents', response_id, symbol, 'no_series', NULL
FROM quote_documents
WHERE response_id NOT IN (SELECT feed_id FROM ${document_entries})
