WITH interviews AS (
    SELECT DISTINCT
        interview_id, arthritis,
        coalesce(arthritis IN (0, 1) AND interviewed_at < TIMESTAMP '2018-09-01', false) AS is_train,
        COLUMNS('^q_'), floor(COLUMNS('^m_') / 10)::INT
    FROM health_interviews
),
answers AS (
    SELECT * FROM interviews UNPIVOT INCLUDE NULLS (category FOR feature IN (COLUMNS('^[qm]_')))
),
counts AS (
    SELECT feature, category, sum(1 - arthritis) AS n0, sum(arthritis) AS n1
    FROM answers
    WHERE is_train
    GROUP BY ALL
),
totals AS (
    SELECT feature, count(*) AS n_categories, sum(n0) AS all0, sum(n1) AS all1 FROM counts GROUP BY feature
),
weighed AS (
    SELECT
        interview_id, arthritis,
        max(all0) * product((coalesce(n0, 0) + 1) / (all0 + n_categories)) AS against,
        max(all1) * product((coalesce(n1, 0) + 1) / (all1 + n_categories)) AS in_favour
    FROM answers
    JOIN totals USING (feature)
    LEFT JOIN counts
        ON counts.feature = answers.feature AND counts.category IS NOT DISTINCT FROM answers.category
    WHERE NOT is_train
    GROUP BY ALL
)
SELECT
    interview_id, arthritis, in_favour / (in_favour + against) AS probability,
    (probability > 0.5)::INT AS predicted
FROM weighed
