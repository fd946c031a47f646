-- The readable lines of the signal file from 2024 on.
WITH records AS (
    SELECT
        line_no,
        list_transform(
            regexp_extract_all(',' || csv_line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        ) AS fields
    FROM dashboard_lines
), typed AS (
    SELECT
        *,
        fields[8] AS day,
        [if(regexp_full_match(text, '\s*[+-]?\d+\s*'), try_cast(text AS BIGINT), NULL) FOR text IN fields] AS integers,
        [
            if(regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'), try_cast(text AS DOUBLE), NULL)
            FOR text IN fields
        ].list_transform(lambda number: if(isfinite(number), number, NULL)) AS numbers
    FROM records
)
SELECT
    line_no, integers[1] AS id, fields[2] AS symbol,
    if(regexp_full_match(day, '\d{4}-\d\d?-\d\d?') AND day >= '0001', try_cast(day AS DATE), NULL) AS trade_date,
    numbers[3] AS open_price, numbers[4] AS close_price, numbers[5] AS high_price, numbers[6] AS low_price,
    integers[7] AS volume,
    numbers[9] AS buy_prob_ml_short, numbers[10] AS buy_prob_ml_medium, numbers[11] AS buy_prob_ml_long,
    CASE lower(fields[12]) WHEN 'true' THEN true WHEN 'false' THEN false END AS ml_processed
FROM typed
WHERE symbol <> '' AND trade_date >= DATE '2024-01-01'
