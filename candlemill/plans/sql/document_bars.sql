-- The sound entries of the responses.
SELECT * EXCLUDE (day, reason) FROM ${document_entries} WHERE reason IS NULL
