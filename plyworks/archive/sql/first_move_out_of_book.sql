-- uses: latest_deliveries, all_plies
WITH plies AS (
    SELECT game_id, ply_no, color, bare_move,
        md5(string_agg(bare_move, ' ') OVER (game ROWS UNBOUNDED PRECEDING)) AS line,
        CASE WHEN ply_no <= 2 THEN base_s ELSE lag(clock_s, 2) OVER game END
            + increment_s - clock_s AS thinking_s,
        (lag(eval) OVER game - eval) * CASE color WHEN 'White' THEN 1 ELSE -1 END AS fall,
        CASE WHEN fall > 0 THEN fall WHEN fall <= 0 THEN 0 END AS loss
    FROM all_plies JOIN latest_deliveries USING (record_id)
    WINDOW game AS (PARTITION BY record_id ORDER BY ply_no)
), shared AS (
    SELECT *, count(*) OVER (PARTITION BY line) >= 10 AS in_book FROM plies
), placed AS (
    SELECT *, (count(*) FILTER (in_book) OVER (PARTITION BY game_id))::INT AS book_plies,
        ply_no = book_plies + 1 AS is_exit
    FROM shared
)
SELECT game_id, book_plies,
    min(color) FILTER (is_exit) AS exit_color, min(bare_move) FILTER (is_exit) AS exit_move,
    min(thinking_s) FILTER (is_exit) AS exit_thinking_s, min(loss) FILTER (is_exit) AS exit_loss,
    avg(thinking_s) FILTER (in_book) AS book_thinking_s, avg(loss) FILTER (in_book) AS book_loss,
    avg(thinking_s) FILTER (NOT in_book) AS later_thinking_s,
    avg(loss) FILTER (NOT in_book) AS later_loss
FROM placed
GROUP BY game_id, book_plies
