SELECT *
FROM move_rows
WHERE game_id <> '' AND ('0x' || md5('1:' || game_id)[1:8])::BIGINT < 0.1 * 2 ** 32
