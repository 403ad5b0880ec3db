-- Each game with the first rule of either cohort that rejects it, or 'kept'.
-- uses: parsed_games, annotated_plies
SELECT *,
    CASE
        WHEN movetext = '' THEN 'no_movetext'
        WHEN time_control = '-' THEN 'untimed'
        WHEN abs(white_elo - black_elo) > 200 THEN 'rating_gap'
        WHEN floor((white_elo + black_elo) / 2) NOT BETWEEN 1000 AND 2000 THEN 'rating_band'
        WHEN base_s < 600 THEN 'too_fast'
        WHEN record_id NOT IN (SELECT record_id FROM annotated_plies) THEN 'unannotated'
        ELSE 'kept'
    END AS move_verdict,
    CASE
        WHEN movetext = '' THEN 'no_movetext'
        WHEN abs(white_bucket - black_bucket) > 2 THEN 'bucket_gap'
        WHEN floor((white_bucket + black_bucket) / 2) NOT BETWEEN 8 AND 22 THEN 'bucket_band'
        ELSE 'kept'
    END AS player_verdict
FROM parsed_games
