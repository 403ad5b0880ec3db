-- The last delivered version of each game that has an id.
-- uses: cohort_verdicts
SELECT *
FROM cohort_verdicts
WHERE game_id <> ''
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY received_at DESC, record_id DESC) = 1
