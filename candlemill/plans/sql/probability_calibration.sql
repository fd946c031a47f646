-- Out-of-sample probabilities and hit rates in ten bands.
SELECT
    horizon,
    len([step FOR step IN range(1, 10) IF probability >= step / 10])::INT AS band,
    count(*) AS n, avg(probability) AS avg_probability, avg(outperformed) AS hit_rate
FROM ${scored_outcomes}
WHERE is_known AND trade_date >= DATE '2024-01-01'
GROUP BY ALL
