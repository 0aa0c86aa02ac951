-- uses: weather_answers, flatten_weather
SELECT response_id, train_no, reason, nullif(count(day_pos), 0)::INT AS n_days,
    min(obs_date) AS first_date, max(obs_date) AS last_date
FROM weather_answers LEFT JOIN flatten_weather USING (response_id, train_no)
GROUP BY ALL
