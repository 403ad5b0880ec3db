-- uses: cohort_verdicts
SELECT record_id, game_id, white, black, result, white_bucket, black_bucket,
    white_rating_diff, black_rating_diff
FROM cohort_verdicts
WHERE player_verdict = 'kept'
