-- uses: labelled_moves
SELECT game_id, move_number, color, COLUMNS('^scaled_')::FLOAT, cluster_no
FROM labelled_moves
WHERE ('0x' || md5(concat('1:', game_id, ':', move_number, ':', color))[1:8])::BIGINT
    < 0.001 * 2 ** 32
