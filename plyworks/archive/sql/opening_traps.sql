-- uses: latest_deliveries, all_plies
WITH plies AS (
    SELECT ply_no, eval, mate_in,
        CASE color WHEN 'White' THEN white_elo ELSE black_elo END AS rating,
        CASE color WHEN 'White' THEN 1 ELSE -1 END AS direction,
        lag(eval) OVER game AS eval_before,
        string_agg(bare_move, ' ') OVER (game ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS opening_line
    FROM all_plies JOIN latest_deliveries USING (record_id)
    WHERE ply_no <= 24
    WINDOW game AS (PARTITION BY record_id ORDER BY ply_no)
), lines AS (
    SELECT floor(rating / 100)::INT AS elo_bucket, opening_line, count(*) AS games,
        count(*) FILTER (
            (eval_before::TEXT::DECIMAL(30, 18) - eval::TEXT::DECIMAL(30, 18)) * direction >= 2
            OR mate_in * direction < 0
        ) AS blunders
    FROM plies
    WHERE rating > 0 AND eval_before IS NOT NULL AND (eval IS NOT NULL OR mate_in IS NOT NULL)
    GROUP BY 1, 2
    HAVING games >= 2 AND blunders > 0
)
SELECT elo_bucket,
    (row_number() OVER (PARTITION BY elo_bucket ORDER BY blunders / (games + 10) DESC, opening_line))
        ::INT AS place,
    opening_line, games, blunders, blunders / games AS blunder_rate
FROM lines
QUALIFY place <= 10
