WITH needed AS (
    SELECT train_no,
        unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM delay_history GROUP BY train_no
), missing AS (
    SELECT *, obs_date - row_number() OVER (PARTITION BY train_no ORDER BY obs_date)::INT AS stretch
    FROM needed ANTI JOIN train_weather USING (train_no, obs_date)
)
SELECT train_no, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INT AS n_days
FROM missing GROUP BY train_no, stretch
