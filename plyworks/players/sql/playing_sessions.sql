-- uses: stored_sides
WITH paused AS (
    SELECT *,
        coalesce(
            played_at - lag(played_at) OVER (PARTITION BY player ORDER BY played_at)
                > INTERVAL 60 MINUTES,
            true
        ) AS opens
    FROM stored_sides
    WHERE player <> '' AND played_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY player ORDER BY played_at) AS session_no
    FROM paused
)
SELECT player, session_no, min(played_at) AS first_played_at, max(played_at) AS last_played_at,
    count(*) AS games, count(*) FILTER (score = 1) AS wins, sum(diff)::BIGINT AS total_rating_diff
FROM numbered
GROUP BY player, session_no
