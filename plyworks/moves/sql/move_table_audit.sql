WITH distinct_rows AS (
    SELECT *, count(*) AS times
    FROM move_rows
    WHERE color IN ('White', 'Black')
        AND COLUMNS('^(game_id|move_number|base_s|increment_s|thinking_s|clock_s)$') IS NOT NULL
    GROUP BY ALL
)
SELECT game_id, color, count(*) AS moves, (sum(times) - count(*))::BIGINT AS copies,
    count(*) - count(DISTINCT move_number) AS clashes,
    (sum(thinking_s) - (
        max(base_s) + sum(increment_s) - first(clock_s ORDER BY move_number DESC, clock_s)
    ))::BIGINT AS residual_s
FROM distinct_rows
GROUP BY game_id, color
HAVING copies <> 0 OR clashes <> 0 OR residual_s <> 0
