WITH squares AS (
    SELECT
        *,
        list_position(['zero', 'one', 'two', 'three', 'four'], outcome) - 1 AS moves,
        ascii(wking_file) - 96 AS wking_x,
        ascii(wrook_file) - 96 AS wrook_x,
        ascii(bking_file) - 96 AS bking_x
    FROM endgame_positions
    WHERE wking_file SIMILAR TO '[a-h]' AND wrook_file SIMILAR TO '[a-h]' AND bking_file SIMILAR TO '[a-h]'
        AND wking_rank BETWEEN 1 AND 8 AND wrook_rank BETWEEN 1 AND 8 AND bking_rank BETWEEN 1 AND 8
),
triangles AS (
    SELECT *, abs(
        wking_x * (wrook_rank - bking_rank) + wrook_x * (bking_rank - wking_rank)
            + bking_x * (wking_rank - wrook_rank)
    ) / 2 AS area
    FROM squares
    WHERE moves IS NOT NULL AND area > 0
),
candidates AS (
    SELECT moves + 1 AS moves, area AS target, min(position_id) AS match_id
    FROM triangles
    WHERE moves >= 1
    GROUP BY ALL
),
matched AS (
    SELECT position_id, outcome, area, match_id, target
    FROM triangles LEFT JOIN candidates USING (moves)
    QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY abs(area - target), match_id) = 1
)
SELECT * FROM matched
