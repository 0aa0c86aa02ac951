-- uses: current_weather, flatten_weather
SELECT *, false AS appended FROM current_weather
UNION ALL
SELECT f.* EXCLUDE (response_id, day_pos), true
FROM flatten_weather f
JOIN (SELECT DISTINCT response_id, fetched_at FROM weather_responses) USING (response_id)
ANTI JOIN current_weather USING (train_no, obs_date)
WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY train_no, obs_date ORDER BY fetched_at, response_id, day_pos) = 1
