-- uses: current_delays, first_station_per_code
WITH trains AS (
    SELECT train_no, first(station ORDER BY run_date DESC, station_pos) AS code,
        min(run_date) AS first_date, max(run_date) AS last_date
    FROM current_delays GROUP BY train_no
)
SELECT train_no, obs_date, temperature_2m_max AS temp_max, temperature_2m_min AS temp_min,
    temperature_2m_mean AS temp_mean, precipitation_sum, rain_sum, wind_speed_10m_max AS wind_speed,
    wind_gusts_10m_max AS wind_gust, relative_humidity_2m_mean AS humidity,
    weather_code AS weathercode
FROM trains
JOIN first_station_per_code s USING (code)
JOIN weather_archive a ON obs_date BETWEEN first_date AND last_date
    AND a.lat = floor(s.lat * 4 + 0.5) / 4 AND a.lon = floor(s.lon * 4 + 0.5) / 4
ANTI JOIN train_weather USING (train_no, obs_date)
