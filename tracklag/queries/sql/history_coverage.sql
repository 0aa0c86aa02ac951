-- uses: current_delays, distinct_trains
WITH runs AS (
    SELECT train_no, run_date, bool_and(delay_min IS NULL) AS silent,
        run_date - lag(run_date) OVER (PARTITION BY train_no ORDER BY run_date) AS gap
    FROM current_delays GROUP BY train_no, run_date
)
SELECT train_no, count(name) > 0 AS listed, count(run_date) AS n_runs,
    count(*) FILTER (silent) AS n_silent_runs, min(run_date) AS first_date,
    max(run_date) AS last_date, max(gap)::INT AS longest_gap_days,
    ((SELECT max(run_date) FROM delay_history) - max(run_date))::INT AS days_behind
FROM runs FULL JOIN distinct_trains USING (train_no)
GROUP BY train_no
