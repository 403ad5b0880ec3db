WITH placed AS (
    SELECT game_id, thinking_s, coalesce(eco, '?') AS eco,
        CASE WHEN move_number <= 12 THEN 'opening' WHEN move_number <= 40 THEN 'middlegame'
            ELSE 'endgame' END AS phase
    FROM move_rows LEFT JOIN (SELECT DISTINCT game_id, eco FROM game_headers) USING (game_id)
    WHERE move_number IS NOT NULL AND thinking_s IS NOT NULL
)
SELECT eco, phase, count(DISTINCT nullif(game_id, '')) AS games, count(*) AS moves,
    avg(thinking_s) AS mean_thinking_s,
    sum(thinking_s) / nullif(sum(sum(thinking_s)) OVER (PARTITION BY eco), 0) AS time_share
FROM placed
GROUP BY eco, phase
