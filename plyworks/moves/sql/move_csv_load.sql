-- uses: csv_fields
WITH checked AS (
    SELECT file_name, line_no, [nullif(x, '') FOR x IN f] AS v
    FROM csv_fields
    WHERE lower(f[2]) IN ('', 'false')
        AND list_bool_and([
            x = '' OR (regexp_full_match(x, '[+-]?\d+') AND try_cast(x AS INT) IS NOT NULL)
            FOR x IN f[6:7] || f[9:13]
        ])
        AND list_bool_and([
            x = '' OR (regexp_full_match(x, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
                AND coalesce(isfinite(try_cast(x AS FLOAT)), false))
            FOR x IN f[16:17]
        ])
)
SELECT file_name, line_no, v[1] AS game_id, v[3] AS white, v[4] AS black, v[5] AS result,
    v[6]::INT AS white_elo, v[7]::INT AS black_elo, v[8] AS speed, v[9]::INT AS base_s,
    v[10]::INT AS increment_s, v[11]::INT AS thinking_s, v[12]::INT AS clock_s,
    v[13]::INT AS move_number, v[14] AS san, v[15] AS color, v[16]::FLOAT AS eval,
    v[17]::FLOAT AS eval_gain
FROM checked
