-- uses: rated_sides
SELECT s.game_id, s.color, s.player, earlier.game_id AS previous_game_id, s.rating,
    earlier.new_rating AS expected_rating, s.rating - earlier.new_rating AS jump
FROM rated_sides s
JOIN rated_sides earlier ON earlier.player = s.player AND earlier.side_no = s.side_no - 1
WHERE jump <> 0
