SELECT game_id, move_number, color, base_s, thinking_s,
    avg(thinking_s) OVER situation AS mean_s,
    stddev_samp(thinking_s) OVER situation AS stddev_s,
    (thinking_s - mean_s) / nullif(stddev_s, 0) AS z_score
FROM move_rows
WHERE COLUMNS('^(move_number|color|base_s|thinking_s)$') IS NOT NULL
WINDOW situation AS (PARTITION BY move_number, color, base_s)
QUALIFY abs(z_score) > 4
