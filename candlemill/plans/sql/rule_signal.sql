-- The rule's two conditions, its score and its buy signal.
WITH conditions AS (
    SELECT
        id, symbol, trade_date,
        list_count(closes[:20]) = 20
            AND list_avg(closes[:10]) - list_avg(closes[:20]) > 1e-10 * abs(list_avg(closes[:20])) AS uptrend,
        count(volume) OVER (series ROWS 4 PRECEDING) = 5
            AND 5 * volume::HUGEINT > sum(volume) OVER (series ROWS 4 PRECEDING) AS vol_confirm
    FROM ${recent_closes}
    WINDOW series AS (PARTITION BY symbol ORDER BY trade_date, id)
)
SELECT *, uptrend::INT + vol_confirm::INT AS score, uptrend AND vol_confirm AS buy_signal FROM conditions
