-- uses: assembled_records as pgn_records, parsed_games
SELECT file_name, first_line_no, line_count, game_id, played_at, white, black, result,
    white_elo, black_elo, white_rating_diff, black_rating_diff, time_control, movetext
FROM parsed_games
