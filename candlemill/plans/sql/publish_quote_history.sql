-- The messages of the downloads.
SELECT * EXCLUDE (feed, feed_id) FROM ${history_bars}
