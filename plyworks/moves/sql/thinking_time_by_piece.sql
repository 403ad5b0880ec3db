-- uses: mover_moves
SELECT
    CASE
        WHEN san[1] = 'K' THEN 'king'
        WHEN san[1] = 'Q' THEN 'queen'
        WHEN san[1] = 'R' THEN 'rook'
        WHEN san[1] = 'B' THEN 'bishop'
        WHEN san[1] = 'N' THEN 'knight'
        WHEN san[1] = 'O' THEN 'castle'
        WHEN san[1] BETWEEN 'a' AND 'h' THEN 'pawn'
        ELSE 'other'
    END AS piece,
    contains(san, 'x') AS is_capture, regexp_matches(san, '[+#]') AS is_check,
    count(*) AS moves, avg(thinking_s) AS mean_thinking_s, avg(own_gain) AS mean_own_gain
FROM mover_moves
WHERE san <> ''
GROUP BY ALL
