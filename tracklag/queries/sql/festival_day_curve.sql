-- uses: final_delays
SELECT festival, (run_date - start_date)::INT AS day_offset, count(*) AS n_runs,
    avg(final_delay) AS mean_delay, avg((final_delay > 15)::INT) AS late_share
FROM (SELECT DISTINCT festival, start_date FROM festivals WHERE start_date <= end_date)
JOIN final_delays ON run_date BETWEEN start_date - 7 AND start_date + 7
GROUP BY ALL
