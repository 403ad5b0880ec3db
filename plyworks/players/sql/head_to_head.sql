-- uses: contest_sides
SELECT player AS player_a, opponent AS player_b, count(*) AS games,
    count(*) FILTER (score = 1) AS a_wins, count(*) FILTER (score = 0.5) AS draws,
    count(*) FILTER (score = 0) AS b_wins, count(*) FILTER (color = 'White') AS a_as_white,
    min(played_at) AS first_played_at, max(played_at) AS last_played_at
FROM contest_sides
WHERE player < opponent
GROUP BY player, opponent
