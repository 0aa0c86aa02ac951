-- uses: current_delays
SELECT train_no, run_date, station_pos, station,
    avg(delay_min) OVER (stop RANGE INTERVAL 6 DAYS PRECEDING) AS mean_7d,
    avg(delay_min) OVER (stop RANGE INTERVAL 29 DAYS PRECEDING) AS mean_30d,
    count(delay_min) OVER (stop RANGE INTERVAL 29 DAYS PRECEDING) AS n_30d
FROM current_delays
WINDOW stop AS (PARTITION BY train_no, station_pos, station ORDER BY run_date)
