-- Each player's games, rating change and level in each month that they played.
-- uses: rated_sides
SELECT player, month_start, count(*) AS games, sum(diff)::BIGINT AS total_rating_diff,
    floor(avg(floor(rating / 100)))::BIGINT AS mean_bucket
FROM rated_sides
GROUP BY player, month_start
