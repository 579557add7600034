WITH observed AS (
    SELECT country, measure, value
    FROM nutrition_surveys
    UNPIVOT (value FOR measure IN (severe_wasting, wasting, overweight, stunting, underweight))
    WHERE country IS NOT NULL AND isfinite(value)
),
sorted AS (
    SELECT country, measure, count(*) AS n, list(value ORDER BY value) AS v FROM observed GROUP BY ALL
),
quartiles AS (
    SELECT country, measure, n, list_transform(
        [greatest(n * 0.25 + 0.5, 1), (n + 1) / 2, least(n * 0.75 + 0.5, n)],
        lambda h: v[floor(h)::INT] + (h - floor(h)) * (v[ceil(h)::INT] - v[floor(h)::INT])
    ) AS q
    FROM sorted
),
sided AS (
    SELECT *, CASE
        WHEN value < q[1] - 1.5 * (q[3] - q[1]) - 1e-9 THEN 'low'
        WHEN value > q[3] + 1.5 * (q[3] - q[1]) + 1e-9 THEN 'high'
    END AS side
    FROM observed JOIN quartiles USING (country, measure)
)
SELECT
    country, measure, n, q[1] AS q1, q[2] AS median, q[3] AS q3,
    min(value) FILTER (side IS NULL) AS whisker_low,
    max(value) FILTER (side IS NULL) AS whisker_high,
    count(side) AS n_outliers
FROM sided
GROUP BY ALL
