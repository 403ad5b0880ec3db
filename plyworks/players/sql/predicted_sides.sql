-- The sides of contests between rated players, with the score that the ratings predict.
-- uses: contest_sides
SELECT own.*, 1 / (1 + pow(10, least((other.rating::BIGINT - own.rating) / 400, 300))) AS expected
FROM contest_sides own
JOIN contest_sides other ON other.game_id = own.game_id AND other.color <> own.color
WHERE own.rating IS NOT NULL AND other.rating IS NOT NULL
