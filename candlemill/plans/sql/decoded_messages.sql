-- Every message with its outcome and, if valid, its bar.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN if(json_type(msg_value) = 'OBJECT', msg_value, NULL) END AS body
    FROM bar_messages
), members AS (
    SELECT
        msg_partition, msg_offset, member.key, member.type, member.value ->> '$' AS text,
        CASE
            WHEN member.key = 'symbol' THEN member.type = 'VARCHAR'
            WHEN member.type = 'NULL' OR member.key = 'date' THEN true
            WHEN member.key = 'volume'
                THEN regexp_full_match(text, '\s*[+-]?\d+\s*') AND try_cast(text AS BIGINT) IS NOT NULL
            ELSE regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*|NaN|-?Infinity')
        END AS is_sound
    FROM objects, json_each(body) AS member
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset, member.key ORDER BY member.id DESC) = 1
), fields AS (
    SELECT
        msg_partition, msg_offset,
        map(list(key), list(text)) AS texts,
        count(*) FILTER (is_needed) = 7 AS is_whole,
        bool_and(is_sound) FILTER (is_needed) AS is_sound
    FROM (SELECT *, regexp_full_match(key, 'symbol|date|(open|close|high|low)_price|volume') AS is_needed FROM members)
    GROUP BY ALL
), judged AS (
    SELECT
        *,
        texts['date'] AS day,
        if(regexp_full_match(day, '\d{4}-\d\d?-\d\d?') AND day >= '0001', try_cast(day AS DATE), NULL) AS bar_day,
        CASE
            WHEN body IS NULL THEN 'malformed'
            WHEN is_whole IS NOT true THEN if(map_contains(texts, 'end_of_data'), 'end_marker', 'missing_field')
            WHEN bar_day IS NULL THEN 'bad_date'
            WHEN NOT is_sound THEN 'bad_value'
            ELSE 'valid'
        END AS outcome,
        if(outcome = 'valid', texts, NULL) AS bar
    FROM objects
    LEFT JOIN fields USING (msg_partition, msg_offset)
)
SELECT
    msg_partition, msg_offset, outcome,
    bar['symbol'] AS symbol,
    if(outcome = 'valid', bar_day, NULL) AS trade_date,
    if(isfinite(bar['open_price']::DOUBLE), bar['open_price']::DOUBLE, NULL) AS open_price,
    if(isfinite(bar['close_price']::DOUBLE), bar['close_price']::DOUBLE, NULL) AS close_price,
    if(isfinite(bar['high_price']::DOUBLE), bar['high_price']::DOUBLE, NULL) AS high_price,
    if(isfinite(bar['low_price']::DOUBLE), bar['low_price']::DOUBLE, NULL) AS low_price,
    bar['volume']::BIGINT AS volume,
    msg_ts, msg_value
FROM judged
