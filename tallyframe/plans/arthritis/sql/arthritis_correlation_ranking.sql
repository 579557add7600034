WITH answers AS (
    SELECT feature, arthritis, CASE WHEN feature LIKE 'm%' OR code NOT IN (77, 99) THEN code END AS value
    FROM (SELECT DISTINCT * FROM health_interviews WHERE arthritis IN (0, 1))
    UNPIVOT (code FOR feature IN (COLUMNS('^[qm]_')))
),
features AS (
    SELECT column_name AS feature FROM (DESCRIBE health_interviews) WHERE regexp_matches(column_name, '^[qm]_')
),
scores AS (
    SELECT
        feature, count(value) AS n,
        CASE WHEN isfinite(corr(value, arthritis)) THEN corr(value, arthritis) END AS r
    FROM features LEFT JOIN answers USING (feature)
    GROUP BY feature
)
SELECT *, (row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, feature))::INT AS rank_no FROM scores
