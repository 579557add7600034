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
    field_no::INT AS field_no,
    count(line_id) - count(texts[field_no]) AS n_missing,
    count(integers[field_no]) AS n_integer,
    count(decimals[field_no]) - n_integer AS n_decimal,
    count(texts[field_no]) - count(decimals[field_no]) AS n_text,
    CASE
        WHEN n_text > 0 OR n_integer + n_decimal = 0 THEN 'string'
        WHEN n_decimal > 0 THEN 'double'
        ELSE 'bigint'
    END AS inferred_type
FROM range(1, 21) AS fields (field_no) LEFT JOIN typed ON true
GROUP BY fields.field_no
