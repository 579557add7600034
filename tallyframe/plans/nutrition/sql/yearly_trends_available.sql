WITH years AS (
    SELECT
        ref_year, count(*) AS n_surveys,
        avg(stunting) FILTER (isfinite(stunting)) AS mean_stunting,
        avg(wasting) FILTER (isfinite(wasting)) AS mean_wasting,
        avg(underweight) FILTER (isfinite(underweight)) AS mean_underweight,
        ref_year IN (2010, 2011, 2012, 2013, 2018, 2019) AS in_report
    FROM nutrition_surveys
    WHERE ref_year IS NOT NULL
    GROUP BY ref_year
)
SELECT * FROM years WHERE coalesce(mean_stunting, mean_wasting, mean_underweight) IS NOT NULL
