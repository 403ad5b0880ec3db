SELECT coalesce(game_id, '') AS ID, false AS MarkAsDeleted,
    coalesce(white, '') AS White, coalesce(black, '') AS Black, coalesce(result, '') AS Result,
    coalesce(white_elo, 0) AS WhiteElo, coalesce(black_elo, 0) AS BlackElo,
    coalesce(speed, '') AS Type, coalesce(base_s, 0) AS StartingTime,
    coalesce(increment_s, 0) AS Increment, coalesce(thinking_s, 0) AS ThinkingTime,
    coalesce(clock_s, 0) AS TimePressure, coalesce(move_number, 0) AS MoveNumber,
    coalesce(san, '') AS Move, coalesce(color, '') AS MoveColor,
    CASE WHEN isfinite(eval) THEN eval ELSE 0 END AS Centipawns,
    CASE WHEN isfinite(eval_gain) THEN eval_gain ELSE 0 END AS CentipawnsGain
FROM move_rows
