SELECT game_id, 'White' AS color, coalesce(white, '') AS player,
    floor(coalesce(white_elo, 0) / 100)::INT AS elo_bucket,
    coalesce(white_rating_diff, 0) AS rating_diff, (result IS NOT DISTINCT FROM '1-0')::INT AS win
FROM game_headers
UNION ALL
SELECT game_id, 'Black', coalesce(black, ''), floor(coalesce(black_elo, 0) / 100)::INT,
    coalesce(black_rating_diff, 0), (result IS NOT DISTINCT FROM '0-1')::INT
FROM game_headers
