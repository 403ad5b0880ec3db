-- uses: stored_games, latest_deliveries
WITH merged AS (
    SELECT *, 'stored' AS origin FROM stored_games ANTI JOIN latest_deliveries USING (game_id)
    UNION ALL BY NAME
    SELECT *, if(game_id IN (SELECT game_id FROM stored_games), 'updated', 'inserted') AS origin
    FROM latest_deliveries
)
SELECT game_id, played_at, white, black, result, white_elo, black_elo, white_rating_diff,
    black_rating_diff, time_control, eco, termination, origin
FROM merged
