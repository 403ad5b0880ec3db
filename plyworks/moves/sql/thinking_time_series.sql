WITH situations AS (
    SELECT color, move_number, avg(thinking_s) AS mean_s, stddev_samp(thinking_s) AS stddev_s,
        list(thinking_s ORDER BY thinking_s) FILTER (thinking_s IS NOT NULL) AS times
    FROM move_rows
    WHERE base_s = 900 AND move_number <= 80 AND color IN ('White', 'Black')
    GROUP BY color, move_number
)
SELECT color, move_number, mean_s, times[(len(times) + 9) // 10] AS p10_s,
    times[(9 * len(times) + 9) // 10] AS p90_s, stddev_s
FROM situations
