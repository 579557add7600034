WITH rates AS (
    SELECT survey_id, income_class, measure, CASE WHEN isfinite(value) THEN value END AS value
    FROM nutrition_surveys
    UNPIVOT INCLUDE NULLS (value FOR measure IN (severe_wasting, wasting, overweight, stunting, underweight))
),
pairs AS (
    SELECT a.income_class, a.measure AS measure_x, b.measure AS measure_y, a.value AS x, b.value AS y
    FROM rates a JOIN rates b ON a.survey_id = b.survey_id AND a.measure < b.measure
)
SELECT
    income_class, measure_x AS measure_a, measure_y AS measure_b, count(x + y) AS n,
    CASE WHEN isfinite(corr(x, y)) THEN corr(x, y) END AS r
FROM pairs
WHERE income_class BETWEEN 0 AND 3
GROUP BY ALL
