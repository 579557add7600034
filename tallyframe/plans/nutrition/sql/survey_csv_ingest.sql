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
)
SELECT
    line_id, integers[1] AS row_index, texts[2] AS iso, texts[3] AS country, texts[4] AS survey_period,
    try_cast(integers[5] AS INT) AS ref_year, try_cast(integers[6] AS INT) AS income_class,
    try_cast(integers[7] AS INT) AS ldc, try_cast(integers[8] AS INT) AS lifd,
    try_cast(integers[9] AS INT) AS lldc_sids, texts[10] AS survey_sample,
    decimals[11] AS severe_wasting, decimals[12] AS wasting, decimals[13] AS overweight,
    decimals[14] AS stunting, decimals[15] AS underweight,
    texts[16] AS notes, texts[17] AS author, texts[18] AS source_title, texts[19] AS short_source,
    decimals[20] AS population
FROM typed
