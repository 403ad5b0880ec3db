-- uses: parsed_games
WITH split AS (
    SELECT record_id, regexp_extract_all(movetext, '\{[^}]*\}?|[^ {]+') AS tokens FROM parsed_games
), tokens AS (
    SELECT record_id, generate_subscripts(tokens, 1) AS token_no, unnest(tokens) AS word FROM split
), followed AS (
    SELECT *, lead(word) OVER (PARTITION BY record_id ORDER BY token_no) AS next_token FROM tokens
), plies AS (
    SELECT *,
        CASE WHEN starts_with(next_token, '{') THEN next_token END AS note,
        regexp_extract(note, '\[%eval ([^\]]*)\]', 1) AS eval_text,
        regexp_extract(note, '\[%clk ([^\]]*)\]', 1) AS clock_text
    FROM followed
    WHERE NOT starts_with(word, '{') AND NOT regexp_full_match(word, '\d+\.+')
        AND word NOT IN ('1-0', '0-1', '1/2-1/2', '*')
)
SELECT record_id,
    (row_number() OVER (PARTITION BY record_id ORDER BY token_no))::INT AS ply_no,
    CASE WHEN ply_no % 2 = 1 THEN 'White' ELSE 'Black' END AS color,
    regexp_replace(word, '[?!]+$', '') AS bare_move,
    regexp_extract(word, '[?!]*$') AS glyph,
    CASE WHEN regexp_full_match(eval_text, '[+-]?\d{1,9}(\.\d+)?') THEN eval_text::DOUBLE END
        AS eval,
    CASE WHEN regexp_full_match(eval_text, '#[+-]?\d{1,9}') THEN eval_text[2:]::INT END AS mate_in,
    CASE WHEN regexp_full_match(clock_text, '\d{1,4}:\d{1,4}:\d{1,4}(\.\d+)?')
        THEN list_dot_product(
            string_split(split_part(clock_text, '.', 1), ':')::DOUBLE[], [3600, 60, 1]
        )::INT
    END AS clock_s
FROM plies
