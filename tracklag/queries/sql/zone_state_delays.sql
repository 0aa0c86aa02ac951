-- uses: current_delays, first_station_per_code
SELECT zone, state, count(*) AS n_calls, count(DISTINCT train_no) AS n_trains,
    count(DISTINCT station) AS n_stations, avg(delay_min) AS mean_delay,
    avg((delay_min > 15)::INT) AS late_share
FROM (
    SELECT d.*, coalesce(zone, '(unknown)') AS zone, coalesce(state, '(unknown)') AS state
    FROM current_delays d LEFT JOIN first_station_per_code ON code = station
    WHERE delay_min IS NOT NULL
)
GROUP BY ROLLUP (zone, state)
HAVING n_calls > 0
