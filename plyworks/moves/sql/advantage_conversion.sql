-- uses: mover_moves
WITH chances AS (
    SELECT rating, min(move_number) AS first_move,
        direction * CASE result WHEN '1-0' THEN 1 WHEN '0-1' THEN -1 ELSE 0 END AS outcome
    FROM mover_moves
    WHERE game_id <> '' AND result IN ('1-0', '0-1', '1/2-1/2') AND rating IS NOT NULL
        AND move_number IS NOT NULL AND own_eval >= 3
    GROUP BY game_id, direction, rating, result
)
SELECT floor(rating / 100)::INT AS elo_bucket, count(*) AS chances,
    count(*) FILTER (outcome = 1) AS wins, count(*) FILTER (outcome = 0) AS draws,
    count(*) FILTER (outcome = -1) AS losses, avg((outcome = 1)::INT) AS conversion_rate,
    avg(first_move) AS mean_first_move
FROM chances
GROUP BY elo_bucket
