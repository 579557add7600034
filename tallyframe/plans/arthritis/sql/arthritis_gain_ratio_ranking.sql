WITH interviews AS (
    SELECT DISTINCT interview_id, arthritis, COLUMNS('^q_'), floor(COLUMNS('^m_') / 10)::INT
    FROM health_interviews
    WHERE arthritis IN (0, 1)
),
answers AS (
    SELECT * FROM interviews UNPIVOT INCLUDE NULLS (category FOR feature IN (COLUMNS('^[qm]_')))
),
scores AS (
    SELECT
        feature,
        entropy([category]) + entropy(arthritis) - entropy([category, arthritis]) AS info_gain,
        entropy([category]) AS split_entropy,
        if(split_entropy = 0, 0, info_gain / split_entropy) AS gain_ratio
    FROM answers
    GROUP BY feature
)
SELECT *, (row_number() OVER (ORDER BY round(gain_ratio, 9) DESC, feature))::INT AS rank_no FROM scores
