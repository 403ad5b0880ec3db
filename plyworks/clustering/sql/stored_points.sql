-- The points in the part files of an old clustering run.
WITH files AS (
    SELECT file_name, string_split_regex(file_text, '\r?\n') AS lines
    FROM point_files
    WHERE file_name LIKE '%part%.csv' AND file_name NOT LIKE '.%'
), points AS (
    SELECT file_name, string_split(lines[1], ',') AS names, unnest(lines[2:]) AS line FROM files
), fields AS (
    SELECT file_name,
        [
            string_split(line, ',')[list_position(names, name)]
            FOR name IN
                ['scaled_WhiteElo', 'scaled_Centipawns', 'scaled_ThinkingTime', 'prediction']
        ] AS texts
    FROM points
    WHERE line <> ''
), typed AS (
    SELECT *,
        [
            CASE WHEN regexp_full_match(x, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
                AND isfinite(try_cast(x AS DOUBLE)) THEN x::DOUBLE END
            FOR x IN texts
        ] AS decimals
    FROM fields
)
SELECT file_name, decimals[1] AS scaled_white_elo, decimals[2] AS scaled_eval,
    decimals[3] AS scaled_thinking_s,
    CASE WHEN regexp_full_match(texts[4], '[+-]?\d+') THEN try_cast(texts[4] AS BIGINT) END
        AS cluster_no
FROM typed
