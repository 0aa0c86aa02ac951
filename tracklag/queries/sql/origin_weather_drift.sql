-- uses: delays_with_weather, first_station_per_code
SELECT station_pos, count(*) AS n_calls,
    avg(((a.precipitation_sum > 0) <> (d.precipitation_sum > 0))::INT) AS mismatch_share,
    avg(abs(a.precipitation_sum - d.precipitation_sum)) AS mean_gap_mm
FROM delays_with_weather d
JOIN first_station_per_code s ON s.code = d.station
JOIN weather_archive a ON a.obs_date = d.run_date
    AND a.lat = floor(s.lat * 4 + 0.5) / 4 AND a.lon = floor(s.lon * 4 + 0.5) / 4
WHERE a.precipitation_sum IS NOT NULL AND d.precipitation_sum IS NOT NULL
GROUP BY station_pos
