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
)
SELECT
    position_id, row_number() OVER (ORDER BY position_id) - 1 AS row_index, outcome,
    wking_x, wrook_x, bking_x,
    sqrt((wrook_x - wking_x) ** 2 + (wrook_rank - wking_rank) ** 2) AS dist_wrook_wking,
    sqrt((wking_x - bking_x) ** 2 + (wking_rank - bking_rank) ** 2) AS dist_wking_bking,
    sqrt((bking_x - wrook_x) ** 2 + (bking_rank - wrook_rank) ** 2) AS dist_bking_wrook,
    area
FROM triangles
