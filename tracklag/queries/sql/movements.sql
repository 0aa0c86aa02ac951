-- uses: current_delays
SELECT a.train_no, a.run_date, a.station AS from_station, b.station AS to_station,
    b.delay_min - a.delay_min AS gain
FROM current_delays a
JOIN current_delays b
    ON b.train_no = a.train_no AND b.run_date = a.run_date AND b.station_pos = a.station_pos + 1
