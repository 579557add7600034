WITH interviews AS (
    SELECT DISTINCT interview_id, arthritis, COLUMNS('^q_'), floor(COLUMNS('^m_') / 10)::INT
    FROM health_interviews
    WHERE arthritis IN (0, 1)
),
answers AS (
    SELECT * FROM interviews UNPIVOT INCLUDE NULLS (category FOR feature IN (COLUMNS('^[qm]_')))
),
categories AS (
    SELECT feature, category, count(*) AS n, greatest(sum(arthritis), sum(1 - arthritis)) AS n_commoner
    FROM answers
    GROUP BY ALL
)
SELECT
    feature, count(*) AS n_categories, sum(n_commoner)::BIGINT AS n_correct, n_correct / sum(n) AS accuracy,
    (row_number() OVER (ORDER BY n_correct DESC, feature))::INT AS rank_no
FROM categories
GROUP BY feature
