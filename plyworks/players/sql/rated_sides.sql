-- The named sides with a time and a rating, numbered in each player's order of play.
-- uses: stored_sides
SELECT *, rating + diff AS new_rating, date_trunc('month', played_at)::DATE AS month_start,
    row_number() OVER (PARTITION BY player ORDER BY played_at, game_id, color DESC) AS side_no
FROM stored_sides
WHERE player <> '' AND played_at IS NOT NULL AND rating IS NOT NULL
