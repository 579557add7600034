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
best AS (
    SELECT feature, (sum(n1) > sum(n0))::INT AS commoner_label
    FROM counts
    GROUP BY feature
    ORDER BY sum(greatest(n0, n1)) DESC, feature
    LIMIT 1
)
SELECT interview_id, arthritis, answers.feature, coalesce((n1 > n0)::INT, commoner_label) AS predicted
FROM answers
JOIN best USING (feature)
LEFT JOIN counts ON counts.feature = answers.feature AND counts.category IS NOT DISTINCT FROM answers.category
WHERE NOT is_train
