-- uses: first_station_per_code
SELECT DISTINCT train_no, station_pos, station, code IS NOT NULL AS known, name, state
FROM delay_history LEFT JOIN first_station_per_code ON code = station
