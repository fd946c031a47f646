-- Accuracy, Brier score and, from the positives' rank sum, the AUC.
WITH known AS (
    SELECT *, if(year(trade_date) < 2024, 'train', 'eval') AS split
    FROM ${scored_outcomes}
    WHERE is_known AND year(trade_date) >= 2021
), ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY horizon, split ORDER BY probability)
            + (count(*) OVER (PARTITION BY horizon, split, probability) - 1) / 2 AS mean_rank
    FROM known
)
SELECT
    horizon, split,
    count(*) AS n,
    sum(outperformed)::BIGINT AS n_positive,
    avg(((probability >= 0.5) = (outperformed = 1))::INT) AS accuracy,
    avg(pow(probability - outperformed, 2)) AS brier,
    (sum(mean_rank * outperformed) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * (n - n_positive), 0) AS auc
FROM ranked
GROUP BY horizon, split
