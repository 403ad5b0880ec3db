-- uses: contest_sides
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player ORDER BY played_at, game_id) AS game_no,
        game_no - row_number() OVER (PARTITION BY player, score ORDER BY played_at, game_id) AS run
    FROM contest_sides
    WHERE played_at IS NOT NULL
), runs AS (
    SELECT player, score, count(*) AS n, min(played_at) AS started_at, max(game_no) AS last_game_no
    FROM numbered
    GROUP BY player, score, run
)
SELECT player, sum(n)::BIGINT AS games,
    coalesce(max(n) FILTER (score = 1), 0) AS longest_wins,
    coalesce(max(n) FILTER (score = 0), 0) AS longest_losses,
    first(started_at ORDER BY n DESC, started_at) FILTER (score = 1) AS best_run_from,
    arg_max(CASE WHEN score = 1 THEN n ELSE 0 END, last_game_no) AS current_wins
FROM runs
GROUP BY player
