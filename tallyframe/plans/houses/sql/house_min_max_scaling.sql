WITH cleaned AS (
    SELECT house_id, CASE WHEN isfinite(COLUMNS('^f[0-9]$')) THEN COLUMNS('^f[0-9]$') END, above_median FROM houses
),
shifted AS (
    SELECT house_id, COLUMNS('^f[0-9]$') - min(COLUMNS('^f[0-9]$')) OVER (), above_median FROM cleaned
)
SELECT house_id, COLUMNS('^f[0-9]$') / coalesce(nullif(max(COLUMNS('^f[0-9]$')) OVER (), 0), 1), above_median
FROM shifted
