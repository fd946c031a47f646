-- The messages that are neither bars nor end markers.
SELECT msg_partition, msg_offset, msg_ts, msg_value, outcome AS reason
FROM ${decoded_messages}
WHERE outcome NOT IN ('valid', 'end_marker')
