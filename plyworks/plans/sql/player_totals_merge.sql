-- uses: games_upsert
WITH sides AS (
    SELECT unnest([white, black]) AS player, unnest([white_elo, black_elo]) AS rating,
        unnest([white_rating_diff, black_rating_diff]) AS diff,
        unnest([result = '1-0', result = '0-1']) AS won
    FROM games_upsert
    WHERE game_id <> ''
)
SELECT player, count(*) AS games, count(*) FILTER (won) AS wins,
    coalesce(sum(diff), 0)::BIGINT AS total_rating_diff,
    floor(avg(floor(coalesce(rating, 0) / 100)))::BIGINT AS mean_bucket
FROM sides
WHERE player <> ''
GROUP BY player
