-- uses: current_weather, final_delays
WITH wet_days AS (
    SELECT *, obs_date - row_number() OVER (PARTITION BY train_no ORDER BY obs_date)::INT AS stretch
    FROM current_weather WHERE precipitation_sum > 0
), spells AS (
    SELECT train_no, min(obs_date) AS start_date, max(obs_date) AS end_date,
        sum(precipitation_sum) AS total_precipitation
    FROM wet_days GROUP BY train_no, stretch HAVING count(*) >= 3
)
SELECT s.*, count(*) FILTER (run_date <= end_date) AS n_runs,
    avg(final_delay) FILTER (run_date <= end_date) AS mean_during,
    avg(final_delay) FILTER (run_date > end_date) AS mean_after
FROM spells s
LEFT JOIN final_delays r ON r.train_no = s.train_no AND run_date BETWEEN start_date AND end_date + 3
GROUP BY ALL
