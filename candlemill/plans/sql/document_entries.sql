-- The entries of the responses' daily series, with null for what cannot be read.
WITH series AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload -> '$."Time Series (Daily)"' END AS days FROM quote_documents
), entries AS (
    SELECT
        response_id, symbol, entry.key AS day,
        list_transform(
            entry.value ->> ['$."1. open"', '$."4. close"', '$."2. high"', '$."3. low"'],
            lambda text: try_cast(regexp_extract(text, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AS DOUBLE)
        ) AS prices,
        entry.value ->> '$."5. volume"' AS shares
    FROM series, json_each(if(json_type(days) = 'OBJECT', days, NULL)) AS entry
    QUALIFY row_number() OVER (PARTITION BY response_id, entry.key ORDER BY entry.id DESC) = 1
)
SELECT
    symbol,
    if(regexp_full_match(day, '\d{4}-\d\d?-\d\d?') AND day >= '0001', try_cast(day AS DATE), NULL) AS trade_date,
    if(isfinite(prices[1]), prices[1], NULL) AS open_price,
    if(isfinite(prices[2]), prices[2], NULL) AS close_price,
    if(isfinite(prices[3]), prices[3], NULL) AS high_price,
    if(isfinite(prices[4]), prices[4], NULL) AS low_price,
    if(regexp_full_match(shares, '\s*[+-]?\d+\s*'), try_cast(shares AS BIGINT), NULL) AS volume,
    'documents' AS feed, response_id AS feed_id, day,
    CASE
        WHEN trade_date IS NULL THEN 'bad_date'
        WHEN list_count([open_price, close_price, high_price, low_price, volume]) < 5 THEN 'bad_value'
    END AS reason
FROM entries
