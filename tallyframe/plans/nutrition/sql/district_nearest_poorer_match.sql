WITH districts AS (
    SELECT district_id, income_class, stunting FROM district_rates WHERE isfinite(stunting)
)
SELECT own.*, poorer.district_id AS match_id, poorer.stunting AS match_stunting
FROM districts own LEFT JOIN districts poorer ON poorer.income_class::BIGINT + 1 = own.income_class
WHERE own.income_class BETWEEN 1 AND 3
QUALIFY row_number() OVER (
    PARTITION BY own.district_id ORDER BY abs(own.stunting - poorer.stunting), poorer.district_id
) = 1
