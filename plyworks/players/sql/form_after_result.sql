-- uses: stored_sides, predicted_sides
WITH following AS (
    SELECT game_id, color,
        lag(CASE WHEN player IS DISTINCT FROM opponent THEN score END) OVER in_time
            AS previous_score,
        floor(epoch(played_at)) - floor(epoch(lag(played_at) OVER in_time)) AS pause_s
    FROM stored_sides
    WHERE played_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY player ORDER BY played_at, game_id, color)
)
SELECT previous_score, list_max([s FOR s IN [0, 900, 3600, 86400] IF s <= pause_s]) AS pause_from_s,
    count(*) AS games, avg(score) AS mean_score, avg(score - expected) AS surplus
FROM following JOIN predicted_sides USING (game_id, color)
WHERE previous_score IS NOT NULL
GROUP BY 1, 2
