-- uses: final_delays
WITH months AS (
    SELECT train_no, date_trunc('month', run_date)::DATE AS month_start, count(*) AS n_runs,
        avg((final_delay <= 15)::INT) AS on_time_share,
        quantile_cont(final_delay, 0.5) AS median_delay,
        quantile_cont(final_delay, 0.9) AS p90_delay
    FROM final_delays GROUP BY ALL
)
SELECT m.*, p.on_time_share AS prior_year_share
FROM months m
LEFT JOIN months p ON p.train_no = m.train_no AND p.month_start + INTERVAL 1 YEAR = m.month_start
