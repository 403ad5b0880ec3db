-- uses: player_months
SELECT month_start, mean_bucket,
    (row_number() OVER (
        PARTITION BY month_start, mean_bucket ORDER BY total_rating_diff DESC, player
    ))::INT AS place,
    player, games, total_rating_diff
FROM player_months
WHERE total_rating_diff > 0
QUALIFY place <= 10
