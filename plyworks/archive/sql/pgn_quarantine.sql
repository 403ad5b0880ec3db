-- uses: parsed_games
WITH judged AS (
    SELECT record_id, unnest([
        CASE WHEN game_id = '' THEN 'no_id' END,
        CASE WHEN '' IN (white, black) THEN 'no_player' END,
        CASE WHEN len([x FOR x IN rating_texts[1:2] IF regexp_full_match(x, '[+-]?\d{1,9}')]) < 2
            THEN 'bad_rating' END,
        CASE WHEN [x FOR x IN rating_texts[3:4] IF NOT regexp_full_match(x, '|[+-]?\d{1,9}')] <> []
            THEN 'bad_rating_diff' END,
        CASE WHEN result NOT IN ('1-0', '0-1', '1/2-1/2', '*') THEN 'bad_result' END,
        CASE WHEN NOT regexp_full_match(time_control, '-|\d{1,9}\+\d{1,9}')
            THEN 'bad_time_control' END,
        CASE WHEN list_unique([t.name FOR t IN tags]) < len(tags) THEN 'repeated_tag' END,
        CASE WHEN regexp_extract_all(pgn, '[^\s\v]+')[-1] NOT IN ('1-0', '0-1', '1/2-1/2', '*')
            THEN 'cut_off' END
    ]) AS fault
    FROM parsed_games
)
SELECT record_id, fault FROM judged WHERE fault IS NOT NULL
UNION ALL
SELECT record_id, 'not_a_game' FROM pgn_records ANTI JOIN parsed_games USING (record_id)
