-- uses: current_weather
SELECT train_no, obs_date, rule
FROM (
    SELECT train_no, obs_date,
        temp_max + temp_min + temp_mean + precipitation_sum + rain_sum + wind_speed + wind_gust
            + humidity + weathercode IS NULL AS missing_value,
        temp_min > temp_mean OR temp_min > temp_max OR temp_mean > temp_max AS temp_order,
        precipitation_sum < 0 OR rain_sum < 0 AS negative_precipitation,
        rain_sum > precipitation_sum AS rain_over_precipitation,
        wind_gust < wind_speed AS gust_below_wind,
        humidity < 0 OR humidity > 100 AS humidity_range
    FROM current_weather
) UNPIVOT (broken FOR rule IN (
    missing_value, temp_order, negative_precipitation, rain_over_precipitation, gust_below_wind,
    humidity_range))
WHERE broken
