SELECT
    outcome, min(position_id) AS first_position_id, count(*) AS n,
    (row_number() OVER appearance)::INT AS class_no,
    lag(outcome) OVER appearance AS previous_outcome
FROM endgame_positions
WHERE outcome IS NOT NULL
GROUP BY outcome
WINDOW appearance AS (ORDER BY min(position_id))
