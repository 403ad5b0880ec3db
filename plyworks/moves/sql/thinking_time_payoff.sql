-- uses: mover_moves
SELECT floor(rating / 100)::INT AS elo_bucket,
    CASE WHEN move_number <= 12 THEN 'opening' WHEN move_number <= 40 THEN 'middlegame'
        ELSE 'endgame' END AS phase,
    list_max([s FOR s IN [0, 2, 5, 10, 20, 40, 80] IF s <= thinking_s]) AS thinking_from_s,
    count(*) AS moves, count(*) FILTER (loss >= 2) AS blunders,
    avg((loss >= 2)::INT) AS blunder_rate, avg(loss) AS mean_loss
FROM mover_moves
WHERE rating IS NOT NULL AND move_number IS NOT NULL AND thinking_s >= 0 AND loss IS NOT NULL
GROUP BY 1, 2, 3
