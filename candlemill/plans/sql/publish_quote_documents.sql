-- The messages of the responses.
SELECT * EXCLUDE (feed, feed_id) FROM ${document_bars}
