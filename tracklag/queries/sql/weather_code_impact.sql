-- uses: runs_with_weather
SELECT weathercode, count(*) AS n_runs, avg(final_delay) AS mean_delay,
    avg((final_delay > 15)::INT) AS late_share, avg(norm) AS usual_delay
FROM runs_with_weather
JOIN (SELECT train_no, avg(final_delay) AS norm FROM runs_with_weather GROUP BY train_no)
    USING (train_no)
GROUP BY weathercode
