WITH means AS (
    SELECT iso, measure, ref_year, count(*) AS n, avg(value) AS mean
    FROM nutrition_surveys UNPIVOT (value FOR measure IN (stunting, wasting, underweight))
    WHERE iso <> '' AND ref_year IS NOT NULL AND isfinite(value)
    GROUP BY ALL
)
SELECT
    *,
    lag(ref_year) OVER by_year AS previous_year,
    lag(mean) OVER by_year AS previous_mean,
    mean / nullif(previous_mean, 0) AS growth_factor
FROM means
WINDOW by_year AS (PARTITION BY iso, measure ORDER BY ref_year)
