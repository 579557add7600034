SELECT
    house_id,
    (row_number() OVER (ORDER BY house_id))::INT AS row_no,
    CASE WHEN isfinite(COLUMNS('^f[0-9]$')) THEN COLUMNS('^f[0-9]$') END,
    above_median
FROM houses
QUALIFY row_no <= 5
