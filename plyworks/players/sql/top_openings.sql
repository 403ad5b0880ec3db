-- uses: stored_games
WITH openings AS (
    SELECT floor((floor(white_elo / 100) + floor(black_elo / 100)) / 2)::INT AS mean_bucket, eco,
        count(*) AS games, avg(white_score) AS white_score
    FROM stored_games
    WHERE white_score IS NOT NULL AND mean_bucket IS NOT NULL AND eco NOT IN ('', '?')
    GROUP BY mean_bucket, eco
)
SELECT mean_bucket,
    (row_number() OVER (PARTITION BY mean_bucket ORDER BY games DESC, eco))::INT AS place,
    eco, games, games / sum(games) OVER (PARTITION BY mean_bucket) AS share, white_score
FROM openings
QUALIFY place <= 5
