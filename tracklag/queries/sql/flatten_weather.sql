-- uses: weather_answers
SELECT response_id, (i - 1)::INT AS day_pos, train_no,
    CASE WHEN daily.time[i] ~ '\d{4}-\d\d-\d\d' THEN try_cast(daily.time[i] AS DATE) END
        AS obs_date,
    daily.temperature_2m_max[i] AS temp_max, daily.temperature_2m_min[i] AS temp_min,
    daily.temperature_2m_mean[i] AS temp_mean, daily.precipitation_sum[i] AS precipitation_sum,
    daily.rain_sum[i] AS rain_sum, daily.wind_speed_10m_max[i] AS wind_speed,
    daily.wind_gusts_10m_max[i] AS wind_gust, daily.relative_humidity_2m_mean[i] AS humidity,
    daily.weather_code[i] AS weathercode
FROM (SELECT *, generate_subscripts(daily.time, 1) AS i FROM weather_answers WHERE reason IS NULL)
