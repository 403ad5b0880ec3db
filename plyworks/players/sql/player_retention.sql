-- uses: stored_sides
WITH active AS (
    SELECT DISTINCT player, date_trunc('month', played_at)::DATE AS month_start
    FROM stored_sides
    WHERE player <> '' AND played_at IS NOT NULL
), newcomers AS (
    SELECT player, min(month_start) AS first_month,
        count(*) OVER (PARTITION BY min(month_start)) AS intake
    FROM active
    GROUP BY player
)
SELECT first_month, date_diff('month', first_month, month_start)::INT AS months_later,
    count(*) AS players, count(*) / min(intake) AS share
FROM active JOIN newcomers USING (player)
GROUP BY 1, 2
