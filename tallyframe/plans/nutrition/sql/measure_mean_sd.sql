WITH observed AS (
    SELECT measure, value
    FROM district_rates
    UNPIVOT (value FOR measure IN (severe_wasting, wasting, overweight, stunting, underweight))
    WHERE isfinite(value)
)
SELECT
    measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
    printf('Mean = %.2f SD = %.2f', round_even(mean, 2), round_even(sd, 2)) AS legend
FROM unnest(['severe_wasting', 'wasting', 'overweight', 'stunting', 'underweight']) AS measures (measure)
LEFT JOIN observed USING (measure)
GROUP BY measure
