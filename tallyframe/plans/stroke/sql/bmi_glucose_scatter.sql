WITH measurements AS (
    SELECT
        record_id,
        CASE
            WHEN regexp_full_match(bmi, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(bmi AS DOUBLE))
            THEN try_cast(bmi AS DOUBLE)
        END AS bmi,
        CASE WHEN isfinite(avg_glucose_level) THEN avg_glucose_level END AS glucose
    FROM stroke_records
    WHERE bmi <> 'N/A'
)
SELECT floor(bmi) AS x_low, 5 * floor(glucose / 5) AS y_low, count(*) AS n, n / sum(n) OVER () AS share
FROM measurements
WHERE bmi IS NOT NULL AND glucose IS NOT NULL
GROUP BY x_low, y_low
