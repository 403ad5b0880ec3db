-- uses: move_csv_load
WITH baseline AS (
    SELECT move_number, color, base_s, avg(thinking_s) AS old_mean_s,
        list(thinking_s ORDER BY thinking_s)[(9 * count(*) + 9) // 10] AS old_p90_s,
        list(thinking_s ORDER BY thinking_s)[(count(*) + 9) // 10] AS old_p10_s,
        stddev_samp(thinking_s) AS old_stddev_s
    FROM move_csv_load
    WHERE COLUMNS('^(move_number|color|base_s|thinking_s)$') IS NOT NULL
    GROUP BY move_number, color, base_s
)
SELECT baseline.*, count(thinking_s) AS moves, avg(thinking_s) AS mean_s,
    count(*) FILTER (thinking_s < old_p10_s) AS below_band,
    count(*) FILTER (thinking_s > old_p90_s) AS above_band
FROM baseline LEFT JOIN move_rows USING (move_number, color, base_s)
GROUP BY ALL
