-- uses: parsed_games, all_plies
WITH sequences AS (
    SELECT record_id, game_id, count(*)::INT AS plies, list(bare_move ORDER BY ply_no) AS moves
    FROM all_plies JOIN parsed_games USING (record_id)
    WHERE game_id <> ''
    GROUP BY record_id, game_id
    HAVING count(*) >= 20
)
SELECT record_id, game_id, plies,
    count(DISTINCT game_id) OVER (PARTITION BY moves) AS games,
    min(game_id) OVER (PARTITION BY moves) AS first_game_id
FROM sequences
QUALIFY games >= 2
