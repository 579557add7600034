SELECT
    record_id,
    CASE
        WHEN regexp_full_match(bmi, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(bmi AS DOUBLE))
        THEN try_cast(bmi AS DOUBLE)
    END AS bmi_value,
    CASE WHEN isfinite(avg_glucose_level) THEN avg_glucose_level END AS glucose,
    CASE
        WHEN work_type = 'children' THEN 'Children'
        WHEN work_type = 'Govt_job' THEN 'Govt Job'
        WHEN work_type = 'Self-employed' THEN 'Self Employed'
        WHEN work_type = 'Never_worked' THEN 'Never Worked'
        WHEN work_type IS NOT NULL THEN 'Private'
    END AS work_label,
    CASE WHEN work_label <> 'Private' THEN 'Non-Private' ELSE work_label END AS work_group,
    (work_label = 'Private')::INT AS is_private,
    (residence_type = 'Urban')::INT AS is_urban,
    stroke
FROM stroke_records
WHERE bmi <> 'N/A'
