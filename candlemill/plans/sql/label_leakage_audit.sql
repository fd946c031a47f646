-- Training labels that are guessed, leaking or clean.
WITH training AS (
    SELECT
        horizon, outperformed,
        CASE
            WHEN forward_return IS NULL OR spy_forward_return IS NULL THEN 'unknown'
            WHEN outcome_date > DATE '2023-12-31' THEN 'leaking'
            ELSE 'clean'
        END AS kind
    FROM ${outperform_labels}
    SEMI JOIN (SELECT id, horizon FROM ${training_matrix} WHERE split = 'train') USING (id, horizon)
)
SELECT
    horizon,
    count(kind) AS n_train,
    count(*) FILTER (outperformed = 1) AS n_positive,
    count(*) FILTER (kind = 'unknown') AS n_unknown,
    count(*) FILTER (kind = 'leaking') AS n_leaking,
    count(*) FILTER (kind = 'clean') AS n_clean,
    avg(outperformed) FILTER (kind = 'clean') AS clean_positive_rate
FROM ${horizons}
LEFT JOIN training USING (horizon)
GROUP BY horizon
