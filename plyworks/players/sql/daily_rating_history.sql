-- uses: rated_sides
SELECT player, played_at::DATE AS play_date, count(*) AS games,
    arg_min(rating, side_no)::BIGINT AS open_rating, max(new_rating) AS high_rating,
    min(new_rating) AS low_rating, arg_max(new_rating, side_no) AS close_rating,
    (sum(sum(diff)) OVER (
        PARTITION BY player ORDER BY play_date RANGE INTERVAL 29 DAYS PRECEDING
    ))::BIGINT AS diff_30d
FROM rated_sides
GROUP BY player, play_date
