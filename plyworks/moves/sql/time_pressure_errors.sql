-- uses: mover_moves
SELECT floor(rating / 100)::INT AS elo_bucket,
    coalesce(list_max([s FOR s IN [10, 30, 60, 180, 600] IF s <= clock_s]), 0) AS clock_from_s,
    count(*) AS moves, count(*) FILTER (loss >= 2) AS blunders,
    avg((loss >= 2)::INT) AS blunder_rate, avg(loss) AS mean_loss
FROM mover_moves
WHERE rating IS NOT NULL AND clock_s IS NOT NULL AND loss IS NOT NULL
GROUP BY 1, 2
