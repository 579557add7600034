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
SELECT count(bmi + glucose) AS n, CASE WHEN isfinite(corr(bmi, glucose)) THEN corr(bmi, glucose) END AS r
FROM measurements
