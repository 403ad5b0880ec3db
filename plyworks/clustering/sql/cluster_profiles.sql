-- uses: labelled_moves
SELECT cluster_no, count(move_no) AS moves, count(DISTINCT nullif(game_id, '')) AS games,
    avg(white_elo) AS mean_white_elo, avg(eval::DOUBLE) AS mean_eval,
    avg(thinking_s) AS mean_thinking_s,
    list(thinking_s ORDER BY thinking_s)[(count(*) + 1) // 2] AS median_thinking_s,
    count(*) FILTER ((color = 'White' AND result = '1-0') OR (color = 'Black' AND result = '0-1'))
        / nullif(count(*) FILTER (color IN ('White', 'Black')), 0) AS mover_win_rate
FROM saved_centres LEFT JOIN labelled_moves USING (cluster_no)
GROUP BY cluster_no
