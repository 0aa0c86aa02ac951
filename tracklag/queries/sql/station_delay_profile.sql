-- uses: current_delays
SELECT train_no, station_pos, station, count(delay_min) AS running_days,
    avg(delay_min) AS mean_delay, max(delay_min) AS max_delay
FROM current_delays GROUP BY ALL
