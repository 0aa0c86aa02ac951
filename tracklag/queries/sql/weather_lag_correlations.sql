-- uses: final_delays, current_weather
WITH lags AS (
    SELECT range::INT AS lag_days FROM range(8)
), measures AS (
    SELECT unnest(['temp_max', 'temp_min', 'temp_mean', 'precipitation_sum', 'rain_sum',
        'wind_speed', 'wind_gust', 'humidity']) AS measure
), readings AS (
    FROM current_weather UNPIVOT (reading FOR measure IN (
        temp_max, temp_min, temp_mean, precipitation_sum, rain_sum, wind_speed, wind_gust,
        humidity))
), pairs AS (
    SELECT measure, lag_days, reading, final_delay
    FROM (SELECT *, run_date - lag_days AS obs_date FROM final_delays, lags)
    JOIN readings USING (train_no, obs_date)
)
SELECT measure, lag_days, count(reading) AS n_runs,
    CASE WHEN min(reading) < max(reading) AND min(final_delay) < max(final_delay)
        THEN corr(reading, final_delay) END AS correlation
FROM (FROM measures, lags) LEFT JOIN pairs USING (measure, lag_days)
GROUP BY measure, lag_days
