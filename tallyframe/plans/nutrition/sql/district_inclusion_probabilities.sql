-- Cap and rescale until the factor stops growing.
WITH RECURSIVE frame AS (
    SELECT district_id, population FROM district_rates WHERE isfinite(population) AND population >= 0
),
design AS (
    SELECT (count(*) + 9) // 10 AS places, count_if(population > 0) <= places AS takes_all FROM frame
),
factors (factor) AS (
    SELECT 0::DOUBLE
    UNION ALL
    SELECT rescaled
    FROM factors, LATERAL (
        SELECT
            ((SELECT places FROM design) - count_if(factor * population >= 1))
                / sum(population) FILTER (factor * population < 1) AS rescaled
        FROM frame
    )
    WHERE isfinite(rescaled) AND rescaled > factor * (1 + 1e-13)
)
SELECT district_id, population, CASE
    WHEN (SELECT takes_all FROM design) THEN sign(population)::DOUBLE
    ELSE least(1, population * (SELECT max(factor) FROM factors))
END AS inclusion_prob
FROM frame
