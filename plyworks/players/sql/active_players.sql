-- The exact numbers that active_players_estimate approximates.
WITH sides AS (
    SELECT unnest([white, black]) AS player,
        strftime(make_timestamp(epoch_us(played_at)), '%Y-%m-%d') AS day_name
    FROM game_headers
    WHERE played_at IS NOT NULL
), periods AS (
    SELECT player, unnest(['day', 'month', 'all']) AS grain,
        unnest([day_name, day_name[1:7], 'all']) AS period_name
    FROM sides
    WHERE player <> ''
)
SELECT grain, period_name, count(*) AS sides, count(DISTINCT player) AS players
FROM periods
GROUP BY grain, period_name
