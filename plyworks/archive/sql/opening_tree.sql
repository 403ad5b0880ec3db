-- uses: parsed_games, all_plies
WITH steps AS (
    SELECT result, ply_no AS depth,
        string_agg(bare_move, ' ') OVER (game ROWS UNBOUNDED PRECEDING) AS opening_line,
        string_agg(bare_move, ' ') OVER (game ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS parent_line
    FROM all_plies JOIN parsed_games USING (record_id)
    WHERE ply_no <= 10 AND result IN ('1-0', '0-1', '1/2-1/2')
    WINDOW game AS (PARTITION BY record_id ORDER BY ply_no)
), lines AS (
    SELECT depth, opening_line, parent_line, count(*) AS games,
        count(*) FILTER (result = '1-0') AS white_wins,
        count(*) FILTER (result = '1/2-1/2') AS draws,
        count(*) FILTER (result = '0-1') AS black_wins
    FROM steps
    GROUP BY depth, opening_line, parent_line
)
SELECT line.* EXCLUDE (parent_line),
    line.games / coalesce(parent.games, (SELECT count(*) FROM steps WHERE depth = 1)) AS share
FROM lines line
LEFT JOIN lines parent ON parent.depth = line.depth - 1 AND parent.opening_line = line.parent_line
WHERE line.games >= 2
