WITH interviews AS (
    SELECT DISTINCT
        interview_id, arthritis, COLUMNS('^[qm]_'),
        coalesce(arthritis IN (0, 1) AND interviewed_at < TIMESTAMP '2018-09-01', false) AS is_train
    FROM health_interviews
),
answers AS (
    SELECT * FROM interviews UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^[qm]_')))
),
counts AS (
    SELECT feature, value, sum(1 - arthritis) AS n0, sum(arthritis) AS n1 FROM answers WHERE is_train GROUP BY ALL
),
totals AS (
    SELECT
        feature, count(DISTINCT [value]) AS n_categories, sum(1 - arthritis) AS all0, sum(arthritis) AS all1,
        avg(value) FILTER (arthritis = 0) AS mean0, nullif(stddev_pop(value) FILTER (arthritis = 0), 0) AS sd0,
        avg(value) FILTER (arthritis = 1) AS mean1, nullif(stddev_pop(value) FILTER (arthritis = 1), 0) AS sd1
    FROM answers
    WHERE is_train
    GROUP BY feature
),
evidence AS (
    SELECT interview_id, arthritis, all0, all1, CASE
        WHEN answers.feature LIKE 'q%'
        THEN ln((coalesce(n1, 0) + 1) / (all1 + n_categories)) - ln((coalesce(n0, 0) + 1) / (all0 + n_categories))
        ELSE ln(sd0 / sd1) + ((answers.value - mean0) / sd0) ** 2 / 2 - ((answers.value - mean1) / sd1) ** 2 / 2
    END AS log_ratio
    FROM answers
    JOIN totals USING (feature)
    LEFT JOIN counts ON counts.feature = answers.feature AND counts.value IS NOT DISTINCT FROM answers.value
    WHERE NOT is_train
)
SELECT
    interview_id, arthritis, max(all1) / (max(all1) + max(all0) * exp(-sum(log_ratio))) AS probability,
    (probability > 0.5)::INT AS predicted
FROM evidence
GROUP BY interview_id, arthritis
