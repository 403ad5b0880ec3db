-- uses: cohort_verdicts
SELECT archive_name, move_verdict, player_verdict, count(*) AS games,
    count(*) / sum(count(*)) OVER (PARTITION BY archive_name) AS share
FROM cohort_verdicts
GROUP BY archive_name, move_verdict, player_verdict
