WITH lines AS (
    SELECT 'train' AS dataset, * FROM phone_train_lines
    UNION ALL
    SELECT 'test', * FROM phone_test_lines
),
parsed AS (
    SELECT
        *,
        list_transform(string_split(raw_line, ','), lambda f: trim(f, E' \t\r\n\f' || chr(11))) AS fields,
        list_transform(list_select(fields, [1, 3, 5, 7, 8, 9, 10, 11, 12, 13]), lambda f: CASE
            WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(f AS DOUBLE))
            THEN try_cast(f AS DOUBLE)
        END) AS x,
        (try_cast(fields[21] AS DOUBLE) >= 1)::INT AS label,
        CASE
            WHEN fields = [''] THEN 'blank'
            WHEN len(fields) < 21 THEN 'too_few_fields'
            WHEN NOT regexp_full_match(fields[21], '[+-]?[0-9]+') THEN 'bad_label'
            WHEN list_count(x) < 10 THEN 'bad_feature'
            ELSE 'valid'
        END AS verdict
    FROM lines
)
SELECT
    dataset, line_id, label,
    x[1] AS battery_power, x[2] AS clock_speed, x[3] AS fc, x[4] AS int_memory, x[5] AS m_dep,
    x[6] AS mobile_wt, x[7] AS n_cores, x[8] AS pc, x[9] AS px_height, x[10] AS px_width
FROM parsed
WHERE verdict = 'valid'
