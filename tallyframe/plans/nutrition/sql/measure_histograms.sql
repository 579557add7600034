WITH bins AS (
    SELECT measure, ceil(value - 0.5)::INT AS bin_center, count(*) AS n
    FROM district_rates UNPIVOT (value FOR measure IN (stunting, underweight, wasting, overweight))
    WHERE value BETWEEN 0 AND CASE WHEN measure IN ('stunting', 'underweight') THEN 60 ELSE 30 END
    GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY measure) AS density FROM bins
