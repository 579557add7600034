WITH levels AS (
    SELECT avg_glucose_level AS threshold, sum(stroke) AS positives, sum(1 - stroke) AS negatives
    FROM stroke_records
    WHERE isfinite(avg_glucose_level) AND stroke IN (0, 1)
    GROUP BY ALL
),
points AS (
    SELECT
        row_number() OVER downwards AS point_no, threshold,
        (sum(positives) OVER downwards)::BIGINT AS tp, (sum(negatives) OVER downwards)::BIGINT AS fp
    FROM levels
    WINDOW downwards AS (ORDER BY threshold DESC)
    UNION ALL
    SELECT 0, NULL, 0, 0
)
SELECT
    *,
    tp / nullif(max(tp) OVER (), 0) AS sensitivity,
    fp / nullif(max(fp) OVER (), 0) AS false_positive_rate
FROM points
