WITH observed AS (
    SELECT district_id, income_class, measure, value
    FROM district_rates UNPIVOT (value FOR measure IN (severe_wasting, wasting, stunting, underweight))
    WHERE income_class BETWEEN 0 AND 3 AND isfinite(value)
),
sorted AS (
    SELECT measure, income_class, count(*) AS n, list(value ORDER BY value) AS v FROM observed GROUP BY ALL
),
quartiles AS (
    SELECT measure, income_class, n, list_transform(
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
    FROM observed JOIN quartiles USING (measure, income_class)
)
SELECT district_id, measure, income_class, value AS rate, side FROM sided WHERE side IS NOT NULL
