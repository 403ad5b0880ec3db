-- uses: complete_moves
WITH widened AS (
    SELECT *, white_elo::DOUBLE AS x, eval::DOUBLE AS y, thinking_s::DOUBLE AS z FROM complete_moves
)
SELECT game_id, move_number, color,
    coalesce((x - min(x) OVER ()) / nullif(max(x) OVER () - min(x) OVER (), 0), 0.5)
        AS scaled_white_elo,
    coalesce((y - min(y) OVER ()) / nullif(max(y) OVER () - min(y) OVER (), 0), 0.5)
        AS scaled_eval,
    coalesce((z - min(z) OVER ()) / nullif(max(z) OVER () - min(z) OVER (), 0), 0.5)
        AS scaled_thinking_s
FROM widened
