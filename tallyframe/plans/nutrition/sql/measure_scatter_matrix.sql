WITH rates AS (
    SELECT district_id, measure, CASE WHEN isfinite(value) THEN value END AS value
    FROM district_rates
    UNPIVOT INCLUDE NULLS (value FOR measure IN (severe_wasting, wasting, overweight, stunting, underweight))
),
pairs AS (
    SELECT a.measure AS measure_x, b.measure AS measure_y, a.value AS x, b.value AS y
    FROM rates a JOIN rates b ON a.district_id = b.district_id AND a.measure < b.measure
),
cells AS (
    SELECT measure_x, measure_y, 2 * floor(x / 2) AS x_low, 2 * floor(y / 2) AS y_low, count(*) AS n
    FROM pairs
    WHERE x IS NOT NULL AND y IS NOT NULL
    GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY measure_x, measure_y) AS share FROM cells
