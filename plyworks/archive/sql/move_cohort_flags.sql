-- uses: cohort_verdicts
SELECT record_id, game_id, nullif(move_verdict, 'kept') AS drop_reason FROM cohort_verdicts
