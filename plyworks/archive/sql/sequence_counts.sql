-- The exact count of every three-ply sequence, which frequent_sequences approximates.
-- uses: all_plies
WITH runs AS (
    SELECT bare_move || ' ' || lead(bare_move, 1) OVER game || ' ' || lead(bare_move, 2) OVER game
        AS move_sequence
    FROM all_plies
    WINDOW game AS (PARTITION BY record_id ORDER BY ply_no)
)
SELECT move_sequence, count(*) AS occurrences
FROM runs
WHERE move_sequence IS NOT NULL
GROUP BY move_sequence
