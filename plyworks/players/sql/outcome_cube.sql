-- uses: stored_sides
SELECT elo_bucket, color, speed, count(*) AS total_games, count(*) FILTER (score = 1) AS wins,
    count(*) FILTER (score = 0.5) AS draws, wins / total_games AS win_rate,
    draws / total_games AS draw_rate
FROM (SELECT *, floor(coalesce(rating, 0) / 100)::INT AS elo_bucket FROM stored_sides)
GROUP BY CUBE (elo_bucket, color, speed)
HAVING count(*) > 0
