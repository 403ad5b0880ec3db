-- uses: player_months
SELECT m.month_start, m.mean_bucket AS from_bucket, later.mean_bucket AS to_bucket,
    count(*) AS players,
    count(*) / sum(count(*)) OVER (PARTITION BY m.month_start, m.mean_bucket) AS share
FROM player_months m
LEFT JOIN player_months later
    ON later.player = m.player AND later.month_start = m.month_start + INTERVAL 1 MONTH
GROUP BY m.month_start, m.mean_bucket, later.mean_bucket
