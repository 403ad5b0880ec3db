WITH plies AS (
    SELECT game_id, move_number, base_s, result, color,
        CASE WHEN count(DISTINCT clock_s) = 1 THEN min(clock_s)::BIGINT END AS clock,
        list(DISTINCT eval::DOUBLE + 0) FILTER (isfinite(eval)) AS evals
    FROM move_rows
    WHERE game_id <> '' AND result IN ('1-0', '0-1', '1/2-1/2') AND base_s > 0
    GROUP BY game_id, move_number, base_s, result, color
)
SELECT CASE WHEN move_number <= 12 THEN 'opening' WHEN move_number <= 40 THEN 'middlegame'
        ELSE 'endgame' END AS phase,
    least(greatest(floor(b.evals[1] + 0.5), -3), 3)::BIGINT AS pawns,
    least(greatest(floor(10 * (w.clock - b.clock) / base_s + 0.5), -5), 5)::BIGINT * 10
        AS clock_lead_percent,
    count(*) AS positions,
    avg(CASE result WHEN '1-0' THEN 1 WHEN '0-1' THEN 0 ELSE 0.5 END::DOUBLE) AS white_score
FROM plies w JOIN plies b USING (game_id, move_number, base_s, result)
WHERE w.color = 'White' AND b.color = 'Black' AND w.clock - b.clock IS NOT NULL AND len(b.evals) = 1
GROUP BY 1, 2, 3
