-- uses: final_delays
SELECT train_no, min(run_date) AS start_date, max(run_date) AS end_date, count(*) AS n_runs,
    avg(final_delay) AS mean_delay, max(final_delay) AS max_delay
FROM (
    SELECT *, row_number() OVER (PARTITION BY train_no ORDER BY run_date)
        - row_number() OVER (PARTITION BY train_no, final_delay > 15 ORDER BY run_date) AS streak
    FROM final_delays
)
WHERE final_delay > 15
GROUP BY train_no, streak
HAVING n_runs >= 3
