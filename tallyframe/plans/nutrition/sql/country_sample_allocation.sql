WITH strata AS (
    SELECT iso, count(*) AS n_stratum, sum(count(*)) OVER () AS n_frame, (n_frame + 9) // 10 AS places
    FROM nutrition_surveys
    WHERE iso <> '' AND isfinite(stunting)
    GROUP BY iso
),
shares AS (
    SELECT
        *,
        (places * n_stratum // n_frame)::BIGINT AS n_base,
        row_number() OVER (ORDER BY places * n_stratum % n_frame DESC, iso) AS turn
    FROM strata
)
SELECT iso, n_stratum, n_base, n_base + (turn <= places - sum(n_base) OVER ())::INT AS n_allocated FROM shares
