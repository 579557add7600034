WITH observed AS (
    SELECT column_name, value
    FROM houses UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE house_id)))
    WHERE isfinite(value)
)
SELECT
    column_name, (place - 1)::INT AS ordinal, (SELECT count(*) FROM houses) AS n_rows, 11 AS n_columns,
    (SELECT count(*) FROM houses) - count(value) AS n_missing, min(value) AS min_value, max(value) AS max_value
FROM unnest(['f0', 'f1', 'f2', 'f3', 'f4', 'f5', 'f6', 'f7', 'f8', 'f9', 'above_median'])
    WITH ORDINALITY AS names (column_name, place)
LEFT JOIN observed USING (column_name)
GROUP BY column_name, place
