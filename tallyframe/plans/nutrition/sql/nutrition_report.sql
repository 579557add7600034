WITH rates AS (
    SELECT district_id, income_class, measure, value
    FROM district_rates
    UNPIVOT (value FOR measure IN (severe_wasting, wasting, overweight, stunting, underweight))
    WHERE isfinite(value)
),
figures AS (
    SELECT 'world_mean' AS section, measure, 'all' AS item, count(*) AS n, avg(value) AS figure
    FROM rates
    WHERE measure <> 'overweight'
    GROUP BY measure
    UNION ALL
    SELECT 'income_median', measure, income_class::VARCHAR, count(*), median(value)
    FROM rates
    WHERE measure <> 'overweight' AND income_class BETWEEN 0 AND 3
    GROUP BY measure, income_class
    UNION ALL
    SELECT 'correlation', a.measure, b.measure, count(*), corr(a.value, b.value)
    FROM rates a JOIN rates b ON a.district_id = b.district_id AND a.measure <> b.measure
    GROUP BY a.measure, b.measure
    UNION ALL
    SELECT 'year_mean', measure, ref_year::VARCHAR, count(*), avg(coalesce(value, 'NaN'))
    FROM nutrition_surveys UNPIVOT INCLUDE NULLS (value FOR measure IN (stunting, wasting, underweight))
    WHERE ref_year IN (2010, 2011, 2012, 2013, 2018, 2019)
    GROUP BY measure, ref_year
)
SELECT * FROM figures WHERE isfinite(figure)
