-- uses: player_sides
WITH even_games AS (
    SELECT game_id
    FROM player_sides
    GROUP BY game_id
    HAVING max(elo_bucket) - min(elo_bucket) <= 2 AND floor(avg(elo_bucket)) BETWEEN 8 AND 22
)
SELECT player, count(*) AS games, floor(avg(elo_bucket))::BIGINT AS mean_bucket,
    sum(rating_diff)::BIGINT AS total_rating_diff
FROM player_sides JOIN even_games USING (game_id)
GROUP BY player
