-- Each live message once, with its label, evaluation and clock read where they are plain.
SELECT DISTINCT game_id, ply_no, san, eval_text, move_label,
    make_timestamp(epoch_us(played_at)) AS played_at,
    CASE WHEN regexp_full_match(move_label, '\d{1,9}\.+')
        THEN try(rtrim(move_label, '.')::INT)
    END AS move_number,
    CASE WHEN regexp_full_match(eval_text, '-?\d{1,9}(\.\d+)?')
        THEN try_cast(eval_text AS DOUBLE)
    END AS eval,
    CASE WHEN regexp_full_match(clock_text, '\d{1,4}:\d{1,4}:\d{1,4}')
        THEN try(list_dot_product(string_split(clock_text, ':')::DOUBLE[], [3600, 60, 1])::INT)
    END AS clock_s,
    coalesce(try_cast(regexp_extract(time_control, '^(-?\d{1,9})(\+|$)', 1) AS INT), 0) AS base_s,
    coalesce(try_cast(regexp_extract(time_control, '^[^+]*\+(-?\d{1,9})(\+|$)', 1) AS INT), 0)
        AS increment_s
FROM ply_feed
