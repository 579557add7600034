-- The rank-sum form of the area, with tied values sharing their mean rank.
WITH markers AS (
    SELECT
        stroke, age, avg_glucose_level AS glucose,
        CASE
            WHEN regexp_full_match(bmi, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(bmi AS DOUBLE))
            THEN try_cast(bmi AS DOUBLE)
        END AS bmi
    FROM stroke_records
    WHERE stroke IN (0, 1)
),
ranked AS (
    SELECT marker, stroke, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank
    FROM markers UNPIVOT (value FOR marker IN (age, glucose, bmi))
    WHERE isfinite(value)
    WINDOW upwards AS (PARTITION BY marker ORDER BY value)
)
SELECT
    marker,
    count(*) FILTER (stroke = 1) AS n_positive,
    count(*) FILTER (stroke = 0) AS n_negative,
    (sum(mid_rank * stroke) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM unnest(['age', 'glucose', 'bmi']) AS names (marker) LEFT JOIN ranked USING (marker)
GROUP BY marker
