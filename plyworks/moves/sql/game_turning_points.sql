-- uses: mover_moves
WITH plies AS (
    SELECT game_id, move_number, color, direction, min(eval) AS eval,
        2 * move_number::BIGINT + (color = 'Black')::INT AS turn
    FROM mover_moves
    WHERE game_id <> '' AND move_number IS NOT NULL AND own_eval IS NOT NULL
    GROUP BY game_id, move_number, color, direction
    HAVING count(DISTINCT mover_moves.eval) = 1
)
SELECT p.game_id, p.move_number, p.color, earlier.eval AS eval_before, p.eval AS eval_after,
    (earlier.eval::DOUBLE - p.eval::DOUBLE) * p.direction AS loss
FROM plies p JOIN plies earlier ON earlier.game_id = p.game_id AND earlier.turn = p.turn - 1
WHERE loss > 0
QUALIFY row_number() OVER (PARTITION BY p.game_id ORDER BY loss DESC, p.turn) = 1
