-- Each game's typed fields, and its movetext on one line.
-- uses: tagged_games
WITH texts AS (
    SELECT *,
        coalesce([t.value FOR t IN tags IF t.name = 'Site'][1], '') AS site,
        coalesce([t.value FOR t IN tags IF t.name = 'White'][1], '') AS white,
        coalesce([t.value FOR t IN tags IF t.name = 'Black'][1], '') AS black,
        coalesce([t.value FOR t IN tags IF t.name = 'Result'][1], '') AS result,
        coalesce([t.value FOR t IN tags IF t.name = 'TimeControl'][1], '') AS time_control,
        coalesce([t.value FOR t IN tags IF t.name = 'ECO'][1], '') AS eco,
        coalesce([t.value FOR t IN tags IF t.name = 'Termination'][1], '') AS termination,
        [t.value FOR t IN tags IF t.name = 'UTCDate'][1] AS utc_date,
        [t.value FOR t IN tags IF t.name = 'UTCTime'][1] AS utc_time,
        [
            [t.value FOR t IN tags IF t.name = 'WhiteElo'][1],
            [t.value FOR t IN tags IF t.name = 'BlackElo'][1],
            [t.value FOR t IN tags IF t.name = 'WhiteRatingDiff'][1],
            [t.value FOR t IN tags IF t.name = 'BlackRatingDiff'][1]
        ] AS rating_texts
    FROM tagged_games
), numbered AS (
    SELECT *,
        [
            CASE WHEN regexp_full_match(x, '[+-]?\d{1,9}') THEN x::INT ELSE 0 END
            FOR x IN rating_texts || string_split(time_control || '+', '+')[1:2]
        ] AS numbers
    FROM texts
)
SELECT *,
    string_split(site, '/')[-1] AS game_id,
    CASE
        WHEN regexp_full_match(utc_date, '\d{4}\.\d\d\.\d\d') AND utc_date >= '0001'
            AND regexp_full_match(utc_time, '\d\d:\d\d:\d\d')
        THEN try_strptime(utc_date || utc_time, '%Y.%m.%d%H:%M:%S')
    END AS played_at,
    numbers[1] AS white_elo,
    numbers[2] AS black_elo,
    numbers[3] AS white_rating_diff,
    numbers[4] AS black_rating_diff,
    numbers[5] AS base_s,
    numbers[6] AS increment_s,
    floor(white_elo / 100)::INT AS white_bucket,
    floor(black_elo / 100)::INT AS black_bucket,
    CASE base_s WHEN 600 THEN 'Rapid' WHEN 900 THEN 'Rapid' WHEN 1800 THEN 'Classical' ELSE '' END
        AS speed,
    trim(regexp_replace(regexp_extract(pgn, '(?s)\n(1\..*)', 1), '[\s\v]+', ' ', 'g'), ' ')
        AS movetext
FROM numbered
