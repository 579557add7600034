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
),
observed AS (
    SELECT * FROM measurements UNPIVOT (value FOR variable IN (glucose, bmi))
),
sorted AS (
    SELECT variable, count(*) AS n, list(value ORDER BY value) AS v FROM observed GROUP BY ALL
),
quartiles AS (
    SELECT variable, n, list_transform(
        [(n + 3) // 2 / 2, (n + 1) / 2, n + 1 - (n + 3) // 2 / 2],
        lambda h: v[floor(h)::INT] + (h - floor(h)) * (v[ceil(h)::INT] - v[floor(h)::INT])
    ) AS q
    FROM sorted
),
sided AS (
    SELECT *, CASE
        WHEN value < q[1] - 1.5 * (q[3] - q[1]) - 1e-9 THEN 'low'
        WHEN value > q[3] + 1.5 * (q[3] - q[1]) + 1e-9 THEN 'high'
    END AS side
    FROM observed JOIN quartiles USING (variable)
)
SELECT
    variable, n, min(value) AS min_value, q[1] AS q1, q[2] AS median, q[3] AS q3, max(value) AS max_value,
    min(value) FILTER (side IS NULL) AS whisker_low,
    max(value) FILTER (side IS NULL) AS whisker_high,
    count(side) AS n_outliers
FROM sided
GROUP BY ALL
