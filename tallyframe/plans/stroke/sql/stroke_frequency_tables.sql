WITH cleaned AS (
    SELECT
        residence_type AS residence,
        CASE
            WHEN work_type = 'children' THEN 'Children'
            WHEN work_type = 'Govt_job' THEN 'Govt Job'
            WHEN work_type = 'Self-employed' THEN 'Self Employed'
            WHEN work_type = 'Never_worked' THEN 'Never Worked'
            WHEN work_type IS NOT NULL THEN 'Private'
        END AS work_label,
        CASE WHEN work_label <> 'Private' THEN 'Non-Private' ELSE work_label END AS work_group
    FROM stroke_records
    WHERE bmi <> 'N/A'
)
SELECT variable, category, count(*) AS n, n / sum(n) OVER (PARTITION BY variable) AS share
FROM cleaned UNPIVOT (category FOR variable IN (residence, work_label, work_group))
GROUP BY variable, category
