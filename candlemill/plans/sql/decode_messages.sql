-- Every message's outcome and bar.
SELECT * EXCLUDE (msg_ts, msg_value) FROM ${decoded_messages}
