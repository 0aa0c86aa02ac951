-- uses: current_delays, first_station_per_code
SELECT station,
    count(*) FILTER (precipitation_sum > 0) AS n_wet,
    count(*) FILTER (precipitation_sum <= 0) AS n_dry,
    count(*) FILTER (precipitation_sum IS NULL) AS n_unknown,
    avg(delay_min) FILTER (precipitation_sum > 0) AS wet_mean,
    avg(delay_min) FILTER (precipitation_sum <= 0) AS dry_mean
FROM current_delays d
LEFT JOIN first_station_per_code s ON s.code = d.station
LEFT JOIN weather_archive a ON a.obs_date = d.run_date
    AND a.lat = floor(s.lat * 4 + 0.5) / 4 AND a.lon = floor(s.lon * 4 + 0.5) / 4
WHERE delay_min IS NOT NULL
GROUP BY station
