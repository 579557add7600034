-- Compares every pair, so it suits small tables only.
WITH interviews AS (
    SELECT DISTINCT
        interview_id, arthritis, COLUMNS('^m_')::DOUBLE,
        coalesce(arthritis IN (0, 1) AND interviewed_at < TIMESTAMP '2018-09-01', false) AS is_train
    FROM health_interviews
    WHERE COLUMNS('^m_') IS NOT NULL
),
neighbors AS (
    SELECT
        own.interview_id, own.arthritis, other.arthritis AS vote,
        (own.m_age - other.m_age) ** 2 + (own.m_height - other.m_height) ** 2
            + (own.m_weight - other.m_weight) ** 2 + (own.m_sick_days - other.m_sick_days) ** 2 AS squared
    FROM interviews own JOIN interviews other ON other.is_train AND NOT own.is_train
    QUALIFY row_number() OVER (PARTITION BY own.interview_id ORDER BY squared, other.interview_id) <= 5
)
SELECT
    interview_id, arthritis, sum(vote)::INT AS votes, max(squared) AS max_squared_distance,
    (2 * sum(vote) > count(*))::INT AS predicted
FROM neighbors
GROUP BY ALL
