-- uses: labelled_moves
SELECT game_id, move_number, color, scaled_white_elo, scaled_eval, scaled_thinking_s, cluster_no,
    distance
FROM labelled_moves
