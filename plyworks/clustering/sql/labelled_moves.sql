-- The complete moves, scaled by the saved bounds, with their nearest saved centre.
-- uses: complete_moves
WITH scaled AS (
    SELECT m.*, row_number() OVER () AS move_no,
        (white_elo - a.lo) / (a.hi - a.lo) AS scaled_white_elo,
        (eval::DOUBLE - b.lo) / (b.hi - b.lo) AS scaled_eval,
        (thinking_s - c.lo) / (c.hi - c.lo) AS scaled_thinking_s,
        white_elo BETWEEN a.lo AND a.hi AND eval::DOUBLE BETWEEN b.lo AND b.hi
            AND thinking_s BETWEEN c.lo AND c.hi AS in_bounds
    FROM complete_moves m
    JOIN saved_bounds a ON a.feature = 'white_elo'
    JOIN saved_bounds b ON b.feature = 'eval'
    JOIN saved_bounds c ON c.feature = 'thinking_s'
)
SELECT m.*, cluster_no,
    sqrt(
        (m.scaled_white_elo - c.scaled_white_elo) ** 2 + (m.scaled_eval - c.scaled_eval) ** 2
        + (m.scaled_thinking_s - c.scaled_thinking_s) ** 2
    ) AS distance
FROM scaled m, saved_centres c
QUALIFY row_number() OVER (PARTITION BY move_no ORDER BY distance, cluster_no) = 1
