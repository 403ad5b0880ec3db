WITH groups AS (
    SELECT (floor(white_elo / 200) * 200)::INT AS rating_band, base_s, move_number,
        count(*) AS n, avg(thinking_s) AS mean_s, list(thinking_s ORDER BY thinking_s) AS times
    FROM move_rows
    WHERE COLUMNS('^(white_elo|base_s|move_number|thinking_s)$') IS NOT NULL
    GROUP BY ALL
)
SELECT rating_band, base_s, move_number, n AS moves, mean_s, times[1] AS min_s,
    times[(n + 9) // 10] AS p10_s, times[(n + 1) // 2] AS p50_s, times[(9 * n + 9) // 10] AS p90_s,
    times[n] AS max_s
FROM groups
