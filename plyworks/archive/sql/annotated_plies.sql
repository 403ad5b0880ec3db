-- uses: parsed_games
WITH found AS (
    SELECT record_id, game_id,
        regexp_extract_all(
            movetext,
            '\d{1,9}\.+ \S+ \{ \[%eval -?\d{1,9}(?:\.\d+)?\] \[%clk \d{1,4}:\d{1,4}:\d{1,4}\] \}'
        ) AS texts
    FROM parsed_games
), plies AS (
    SELECT record_id, game_id, generate_subscripts(texts, 1)::INT AS match_no,
        string_split(unnest(texts), ' ') AS words
    FROM found
)
SELECT record_id, match_no, game_id,
    rtrim(words[1], '.')::INT AS move_number,
    CASE WHEN words[1] LIKE '%..' THEN 'Black' ELSE 'White' END AS color,
    words[2] AS san,
    rtrim(words[5], ']')::DOUBLE AS eval,
    list_dot_product(string_split(rtrim(words[7], ']'), ':')::DOUBLE[], [3600, 60, 1])::INT
        AS clock_s
FROM plies
