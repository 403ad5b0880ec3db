-- uses: tagged_games
WITH lines AS (
    SELECT archive_name, record_id, generate_subscripts(tags, 1) AS line_no, unnest(tags) AS tag
    FROM tagged_games
), per_game AS (
    SELECT archive_name, tag.name AS tag_name, arg_min(tag.value, line_no) AS first_value,
        count(*) > 1 AS repeated
    FROM lines
    GROUP BY archive_name, record_id, tag.name
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY archive_name, tag_name, first_value) AS uses FROM per_game
)
SELECT archive_name, tag_name, count(*) AS games,
    count(*) / (SELECT count(*) FROM tagged_games g WHERE g.archive_name = counted.archive_name)
        AS coverage,
    count(*) FILTER (repeated) AS repeated_in,
    count(DISTINCT first_value) AS distinct_values,
    first(first_value ORDER BY uses DESC, first_value) AS top_value
FROM counted
GROUP BY archive_name, tag_name
