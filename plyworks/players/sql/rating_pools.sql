-- uses: stored_sides
WITH RECURSIVE links AS (
    SELECT DISTINCT player, opponent FROM stored_sides WHERE player <> ''
), reached (origin, player) AS (
    SELECT player, player FROM links
    UNION
    SELECT origin, opponent FROM reached JOIN links USING (player) WHERE opponent > origin
)
SELECT player, min(origin) AS pool_name, count(*) OVER (PARTITION BY min(origin)) AS pool_size
FROM reached
GROUP BY player
