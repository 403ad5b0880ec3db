-- uses: complete_moves
WITH cells AS (
    SELECT floor(white_elo / 50)::BIGINT AS rating, floor(eval::DOUBLE / 0.5)::BIGINT AS pawns,
        floor(thinking_s / 5)::BIGINT AS seconds
    FROM complete_moves
), planes AS (
    SELECT 'eval' AS x_feature, 'white_elo' AS y_feature, pawns AS x_cell, rating AS y_cell
    FROM cells
    UNION ALL SELECT 'eval', 'thinking_s', pawns, seconds FROM cells
    UNION ALL SELECT 'thinking_s', 'white_elo', seconds, rating FROM cells
)
SELECT *, count(*) AS moves, count(*) / (SELECT count(*) FROM cells) AS share
FROM planes
GROUP BY x_feature, y_feature, x_cell, y_cell
