WITH districts AS (
    SELECT
        district_id,
        CASE WHEN isfinite(stunting) THEN stunting END AS stunting,
        CASE WHEN isfinite(population) AND population > 0 THEN population ELSE 0 END AS population
    FROM district_rates
)
SELECT
    district_id, row_number() OVER upwards AS row_no, stunting,
    sum(population) OVER upwards AS running_population
FROM districts
WINDOW upwards AS (ORDER BY stunting NULLS LAST, district_id)
