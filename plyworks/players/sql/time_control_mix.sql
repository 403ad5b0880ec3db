-- uses: stored_games
SELECT coalesce(time_control, '') AS time_control, base_s, increment_s, speed, count(*) AS games,
    count(*) / sum(count(*)) OVER () AS share,
    count(*) FILTER (termination = 'Time forfeit') / count(*) AS forfeit_rate
FROM stored_games
GROUP BY 1, 2, 3, 4
