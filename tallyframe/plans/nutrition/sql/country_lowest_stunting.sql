SELECT iso, survey_id, ref_year, stunting
FROM nutrition_surveys
WHERE iso <> '' AND isfinite(stunting)
QUALIFY row_number() OVER (PARTITION BY iso ORDER BY stunting, survey_id) = 1
