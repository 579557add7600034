WITH years AS (
    SELECT
        ref_year, count(*) AS n_surveys,
        CASE WHEN count_if(isfinite(stunting)) = count(*) THEN avg(stunting) END AS mean_stunting,
        CASE WHEN count_if(isfinite(wasting)) = count(*) THEN avg(wasting) END AS mean_wasting,
        CASE WHEN count_if(isfinite(underweight)) = count(*) THEN avg(underweight) END AS mean_underweight,
        ref_year IN (2010, 2011, 2012, 2013, 2018, 2019) AS in_report
    FROM nutrition_surveys
    WHERE ref_year IS NOT NULL
    GROUP BY ref_year
)
SELECT * FROM years WHERE coalesce(mean_stunting, mean_wasting, mean_underweight) IS NOT NULL
