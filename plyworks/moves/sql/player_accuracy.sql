-- uses: mover_moves
WITH players AS (
    SELECT player, floor(avg(floor(rating / 100)))::BIGINT AS mean_bucket, count(*) AS moves,
        avg(loss) AS mean_loss, count(*) FILTER (loss >= 2) / count(*) AS blunder_rate,
        list(thinking_s ORDER BY thinking_s)[(count(*) + 1) // 2] AS median_thinking_s
    FROM mover_moves
    WHERE player <> '' AND rating IS NOT NULL AND thinking_s IS NOT NULL AND loss IS NOT NULL
    GROUP BY player
)
SELECT *, rank() OVER (PARTITION BY mean_bucket ORDER BY blunder_rate) AS peer_rank FROM players
