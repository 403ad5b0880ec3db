-- uses: feed_plies
SELECT game_id, ply_no, move_number,
    CASE WHEN move_label LIKE '%..' THEN 'Black' ELSE 'White' END AS color,
    clock_s, coalesce(lag(clock_s) OVER side, base_s) + increment_s - clock_s AS thinking_s,
    eval, eval - coalesce(lag(eval) OVER side, 0) AS eval_gain
FROM feed_plies
WHERE move_number IS NOT NULL AND eval IS NOT NULL AND clock_s IS NOT NULL
WINDOW side AS (PARTITION BY game_id, move_label LIKE '%..' ORDER BY ply_no)
