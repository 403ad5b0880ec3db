-- The sides of finished games between two different, named players.
-- uses: stored_sides
SELECT *
FROM stored_sides
WHERE score IS NOT NULL AND player <> '' AND opponent <> '' AND player <> opponent
