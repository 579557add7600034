WITH records AS (
    SELECT line_id, list_transform(
        regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda f: nullif(nullif(trim(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ' '), ''), 'NA')
    ) AS texts
    FROM survey_csv_lines
    WHERE line_no <> 1 AND regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){20}')
),
typed AS (
    SELECT
        *,
        list_transform(
            texts, lambda t: CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN try_cast(t AS BIGINT) END
        ) AS integers,
        list_transform(texts, lambda t: CASE
            WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(t AS DOUBLE))
            THEN try_cast(t AS DOUBLE)
        END) AS decimals
    FROM records
),
surveys AS (
    SELECT iso, ref_year, stunting FROM nutrition_surveys
    UNION ALL
    SELECT texts[2], try_cast(integers[5] AS INT), decimals[14] FROM typed
)
SELECT iso, ref_year, count(*) AS n, avg(stunting) AS mean_stunting
FROM surveys
WHERE iso <> '' AND ref_year IS NOT NULL AND isfinite(stunting)
GROUP BY ALL
