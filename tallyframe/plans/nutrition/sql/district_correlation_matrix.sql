WITH rates AS (
    SELECT district_id, measure, CASE WHEN isfinite(value) THEN value END AS value
    FROM district_rates
    UNPIVOT INCLUDE NULLS (value FOR measure IN (severe_wasting, wasting, overweight, stunting, underweight))
),
pairs AS (
    SELECT a.measure AS measure_x, b.measure AS measure_y, a.value AS x, b.value AS y
    FROM rates a JOIN rates b ON a.district_id = b.district_id AND a.measure < b.measure
)
SELECT measure_x, measure_y, count(x + y) AS n, CASE WHEN isfinite(corr(x, y)) THEN corr(x, y) END AS r
FROM pairs
GROUP BY ALL
