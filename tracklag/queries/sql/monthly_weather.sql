-- uses: current_weather
WITH days AS (
    SELECT *, date_trunc('month', obs_date)::DATE AS month_start,
        count(weathercode) OVER (PARTITION BY train_no, month_start, weathercode) AS days_with_code
    FROM current_weather
)
SELECT train_no, month_start, count(*) AS n_days,
    count(*) FILTER (precipitation_sum > 0) AS wet_days,
    sum(precipitation_sum) AS total_precipitation, avg(temp_mean) AS mean_temp,
    max(temp_max) AS max_temp, min(temp_min) AS min_temp, max(wind_gust) AS max_gust,
    first(weathercode ORDER BY days_with_code DESC, weathercode) AS common_code
FROM days GROUP BY train_no, month_start
