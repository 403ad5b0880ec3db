-- Both sides of each stored game.
-- uses: stored_games
SELECT game_id, played_at, speed, 'White' AS color, white AS player, black AS opponent,
    white_elo AS rating, coalesce(white_rating_diff, 0)::BIGINT AS diff, white_score AS score
FROM stored_games
UNION ALL
SELECT game_id, played_at, speed, 'Black', black, white,
    black_elo, coalesce(black_rating_diff, 0), 1 - white_score
FROM stored_games
